"""Jobs on the flight network.

The flight graph has one vertex per airport id (the smallest name when an id
repeats) plus one per flight end missing from ``airport``, and one directed
edge per flight row, repeats and loops included.  The optional side table
``airport_info`` is reduced to one ``(city, code)`` per airport id, the
smallest, before any join, so joins never multiply airports.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens.functions.ids import split_attribute
from graphlens.functions.time import instant_to_ntz
from graphlens.graph import Graph, bidirect_edges, reverse_edges
from graphlens.operators import joins as jn
from graphlens.operators.betweenness import betweenness
from graphlens.operators.ordering import top_ranked
from graphlens.operators.pagerank import page_rank
from graphlens.operators.pregel import propagate
from graphlens.operators.shortest_paths import bad_weight_edges, shortest_paths
from graphlens.operators.sketches import distinct_per_group
from graphlens.operators.spanning_forest import lightest_forest
from graphlens.operators.strong_components import strong_components
from graphlens.operators.timetable import fleet_needed
from graphlens.plans.common import job_store, new_run, table
from graphlens.sources.flights import FLIGHT_COLUMNS, build_flight_graph, reduce_airport_info, timed_flights
from graphlens.sources.sinks import viewer_edges, write_report, write_table


def flight_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "flight").select(*FLIGHT_COLUMNS)


def flight_graph(spark: SparkSession, base_dir: str) -> Graph:
    return build_flight_graph(table(spark, base_dir, "airport"), flight_table(spark, base_dir))


def side_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return reduce_airport_info(table(spark, base_dir, "airport_info"))


def graph_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the vertex and edge tables of the flight graph; return the vertices."""
    airport, flight = table(spark, base_dir, "airport"), flight_table(spark, base_dir)
    g = build_flight_graph(airport, flight)
    store = new_run(spark, "flight_graph_build")
    write_table(g.edges, store.path + "/edges")
    return write_table(g.vertices, store.path + "/vertices")


def _stored_flight_graph(spark: SparkSession, base_dir: str) -> Graph:
    """The flight graph with written vertices, so adaptive execution can split joins at busy airports."""
    g = flight_graph(spark, base_dir)
    return Graph(write_table(g.vertices, new_run(spark, "flight_vertices").path), g.edges)


def triplets(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _stored_flight_graph(spark, base_dir).triplets()
    return t.select(F.col("edge.src").alias("src"), F.col("edge.dst").alias("dst"),
                    F.col("edge.flight_no").alias("flight_no"), F.col("edge.minutes").alias("minutes"),
                    F.col("src.name").alias("src_name"), F.col("dst.name").alias("dst_name"))


def triplet_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _stored_flight_graph(spark, base_dir).triplets()
    text = F.concat(F.lit("Departs from: "), F.coalesce(F.col("src.name"), F.lit("null")),
                    F.lit(" - Arrives at: "), F.coalesce(F.col("dst.name"), F.lit("null")),
                    F.lit(" - Flight Number: "), F.coalesce(F.col("edge.flight_no"), F.lit("null")))
    return t.select(text.alias("line"))


def triplet_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one text line per flight and return the lines read back."""
    path = new_run(spark, "flight_triplet_report").path + "/report"
    write_report(triplet_lines(spark, base_dir), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def name_city(spark: SparkSession, base_dir: str) -> DataFrame:
    v = flight_graph(spark, base_dir).vertices
    return jn.join_vertices(v, side_table(spark, base_dir),
                            lambda info: {"name": F.concat(F.col("name"), F.lit(":"), info["city"])})


def info_attach(spark: SparkSession, base_dir: str) -> DataFrame:
    return jn.attach(flight_graph(spark, base_dir).vertices, side_table(spark, base_dir))


def info_default(spark: SparkSession, base_dir: str) -> DataFrame:
    return jn.attach_default(flight_graph(spark, base_dir).vertices, side_table(spark, base_dir),
                             {"city": "NA", "code": "NA"})


def airport_record(spark: SparkSession, base_dir: str) -> DataFrame:
    return jn.attach_flat(flight_graph(spark, base_dir).vertices, side_table(spark, base_dir), "")


def city_sentence(spark: SparkSession, base_dir: str) -> DataFrame:
    v = flight_graph(spark, base_dir).vertices
    return jn.vertex_inner_join(
        v, side_table(spark, base_dir),
        lambda info: {"text": F.concat(F.col("name"), F.lit(" is in "), info["city"])})


def city_sentence_all(spark: SparkSession, base_dir: str) -> DataFrame:
    v = flight_graph(spark, base_dir).vertices
    return jn.vertex_left_join(
        v, side_table(spark, base_dir),
        lambda info: {"text": F.when(info.isNotNull(), F.concat(F.col("name"), F.lit(" is in "), info["city"]))
                      .otherwise(F.concat(F.col("name"), F.lit(" is in an unknown city")))})


def name_restore(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_city(spark, base_dir).select("id", split_attribute("name").alias("name"))


def usable_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights with a known, non-negative duration (the others cannot be weighed)."""
    f = flight_table(spark, base_dir)
    return f.where(F.col("minutes").isNotNull() & (F.col("minutes") >= 0))


def route_paths(spark: SparkSession, base_dir: str, source: int = 1) -> DataFrame:
    """Least total minutes and the route from ``source``; writes the flights left out."""
    airport, flight = table(spark, base_dir, "airport"), flight_table(spark, base_dir)
    store = job_store(spark, "flight_shortest_paths", [airport, flight], {"source": source})
    store.save_table("left_out", bad_weight_edges(flight, "minutes"))
    g = build_flight_graph(airport, flight)
    usable = flight.where(F.col("minutes").isNotNull() & (F.col("minutes") >= 0))
    return store.result(lambda: shortest_paths(usable, source, g.vertices, weight="minutes", store=store))


def hops_from_hub(spark: SparkSession, base_dir: str, source: int = 1) -> DataFrame:
    """Fewest flights from ``source`` by user-defined propagation (min hop count)."""
    airport, flight = table(spark, base_dir, "airport"), flight_table(spark, base_dir)
    g = build_flight_graph(airport, flight)
    store = job_store(spark, "flight_hops_from_hub", [airport, flight], {"source": source})
    return store.result(lambda: propagate(
        g.vertices, g.edges.select("src", "dst"),
        initial_value=F.when(F.col("id") == F.lit(source), F.lit(0)).cast("long"),
        initial_msg=F.lit(None).cast("long"),
        update=lambda value, msg: F.least(value, msg),
        merge=F.min,
        send_to_dst=lambda sv, dv, edge: F.when(sv.isNotNull() & (dv.isNull() | (sv + 1 < dv)), sv + 1),
        store=store).withColumnRenamed("value", "hops"))


def earliest_arrivals(spark: SparkSession, base_dir: str, source: int = 1, start: str = "2026-01-01 00:00:00") -> DataFrame:
    """``(id, arrival)``: when a traveller who is at ``source`` from ``start`` on can be at each airport.

    They can take any flight that leaves at or after the moment they get to
    its airport.  Flights without a usable duration, or landing after the
    year 9999, are left out.  Airports out of reach have a NULL arrival.
    """
    airport, flight = table(spark, base_dir, "airport"), flight_table(spark, base_dir)
    store = job_store(spark, "flight_earliest_arrival", [airport, flight], {"source": source, "start": start})
    begin = (datetime.fromisoformat(start) - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    legs = timed_flights(flight).select("src", "dst", "leaves", "lands")
    arrivals = store.result(lambda: propagate(
        build_flight_graph(airport, flight).vertices, legs,
        initial_value=F.when(F.col("id") == F.lit(source), F.lit(begin)).cast("long"),
        initial_msg=F.lit(None).cast("long"),
        update=lambda value, msg: F.least(value, msg),
        merge=F.min,
        send_to_dst=lambda sv, dv, leg: F.when((leg["leaves"] >= sv) & (dv.isNull() | (leg["lands"] < dv)), leg["lands"]),
        store=store))
    return arrivals.select("id", instant_to_ntz(F.timestamp_micros("value")).alias("arrival"))


def return_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(id, component)``: airports between which one can fly there and back, with changes or without."""
    g = flight_graph(spark, base_dir)
    return strong_components(g.edges, g.vertices)


def lightest_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """The links of least total minutes that connect all airports which flights connect."""
    return lightest_forest(usable_flights(spark, base_dir), "minutes")


def transfer_load(spark: SparkSession, base_dir: str, sources: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """How much each airport serves as a place to change for travellers from ``sources``."""
    g = _stored_flight_graph(spark, base_dir)
    return betweenness(g.edges, g.vertices, list(sources))


def aircraft_needed(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many aircraft each airport needs before the first flight, and holds after the last; repeated rows are one flight."""
    return fleet_needed(timed_flights(flight_table(spark, base_dir).distinct()), flight_graph(spark, base_dir).vertices)


def ranks(spark: SparkSession, base_dir: str, tol: float = 0.001) -> DataFrame:
    airport, flight = table(spark, base_dir, "airport"), flight_table(spark, base_dir)
    g = build_flight_graph(airport, flight)
    store = job_store(spark, "flight_page_rank", [airport, flight], {"tol": tol})
    return store.result(lambda: page_rank(g.edges, g.vertices, tol=tol, store=store))


def top_airports_with_city(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    top = top_ranked(ranks(spark, base_dir), k)
    v = flight_graph(spark, base_dir).vertices
    side = side_table(spark, base_dir).select("id", "city")
    return (top.join(v, "id", "left").join(side, "id", "left")
            .select("id", "rank", "name", "city").orderBy(F.desc("rank"), "id"))


def in_neighbors(spark: SparkSession, base_dir: str, v: int = 1) -> DataFrame:
    return Graph.from_edges(flight_table(spark, base_dir)).in_neighbors(v)


def short_flight_subgraph(spark: SparkSession, base_dir: str, max_minutes: int = 90) -> DataFrame:
    """Keep flights of at most ``max_minutes``; the vertex table stays whole."""
    g = flight_graph(spark, base_dir).subgraph(F.col("minutes").isNotNull() & (F.col("minutes") <= max_minutes))
    return g.edges


def reverse_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return reverse_edges(flight_table(spark, base_dir))


def bidirect_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return bidirect_edges(flight_table(spark, base_dir))


def edge_export(spark: SparkSession, base_dir: str) -> DataFrame:
    flight = flight_table(spark, base_dir)
    store = new_run(spark, "flight_edge_export")
    edges = viewer_edges(flight, [F.col("dep_ts"), F.col("flight_no"), F.col("minutes")],
                         path=store.path + "/numbering")
    return write_table(edges, store.path + "/edges")


def route_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    g = flight_graph(spark, base_dir)
    routes = g.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_flights"))
    names_s = g.vertices.select(F.col("id").alias("src"), F.col("name").alias("src_name"))
    names_d = g.vertices.select(F.col("id").alias("dst"), F.col("name").alias("dst_name"))
    return routes.join(names_s, "src", "left").join(names_d, "dst", "left") \
        .select("src", "dst", "n_flights", "src_name", "dst_name")


def dangling_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flight ends missing from ``airport`` with the number of flights using each."""
    f = flight_table(spark, base_dir)
    known = table(spark, base_dir, "airport").select(F.col("airport_id").alias("id")).distinct()
    ends = f.select(F.array_distinct(F.array("src", "dst")).alias("ends")).select(F.explode("ends").alias("id"))
    return (ends.join(known, "id", "left_anti").groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_flights")))


def duplicate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    a = table(spark, base_dir, "airport")
    return (a.groupBy("airport_id").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("name").alias("n_names"))
            .where(F.col("n_rows") >= 2))


def approx_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct destinations per departure airport.

    Every airport's figure must be within 5%; a sketch misses small counts by
    one value (10% of ten), so the count is exact: distinct routes first,
    then routes per airport.
    """
    return distinct_per_group(flight_table(spark, base_dir), "dst", by=["src"])


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what several jobs return, over views named after
# the tables; tests compare the jobs with them.
_VERTICES = """(SELECT id, name FROM (SELECT airport_id AS id, name, row_number() OVER (
    PARTITION BY airport_id ORDER BY name NULLS FIRST) AS rn FROM airport) WHERE rn = 1
  UNION ALL
  SELECT e.id, CAST(NULL AS VARCHAR) FROM (SELECT src AS id FROM flight UNION SELECT dst FROM flight) e
  WHERE e.id NOT IN (SELECT airport_id FROM airport))"""
_SIDE = """(SELECT airport_id AS id, city, code FROM (
  SELECT *, row_number() OVER (PARTITION BY airport_id ORDER BY city NULLS FIRST, code NULLS FIRST) AS rn
  FROM airport_info) WHERE rn = 1)"""

GRAPH_BUILD_SQL = f"SELECT id, name FROM {_VERTICES}"
TRIPLETS_SQL = f"""
SELECT f.src, f.dst, f.flight_no, f.minutes, s.name AS src_name, d.name AS dst_name
FROM flight f JOIN {_VERTICES} s ON s.id = f.src JOIN {_VERTICES} d ON d.id = f.dst
"""
TRIPLET_REPORT_SQL = f"""
SELECT 'Departs from: ' || coalesce(s.name, 'null') || ' - Arrives at: ' || coalesce(d.name, 'null')
       || ' - Flight Number: ' || f.flight_no AS line
FROM flight f JOIN {_VERTICES} s ON s.id = f.src JOIN {_VERTICES} d ON d.id = f.dst
"""
NAME_CITY_SQL = f"""
SELECT v.id, CASE WHEN i.id IS NOT NULL THEN v.name || ':' || i.city ELSE v.name END AS name
FROM {_VERTICES} v LEFT JOIN {_SIDE} i ON i.id = v.id
"""
INFO_ATTACH_SQL = f"""
SELECT v.id, v.name, CASE WHEN i.id IS NOT NULL THEN {{'city': i.city, 'code': i.code}} END AS info
FROM {_VERTICES} v LEFT JOIN {_SIDE} i ON i.id = v.id
"""
INFO_DEFAULT_SQL = f"""
SELECT v.id, v.name, CASE WHEN i.id IS NOT NULL THEN {{'city': i.city, 'code': i.code}}
                          ELSE {{'city': 'NA', 'code': 'NA'}} END AS info
FROM {_VERTICES} v LEFT JOIN {_SIDE} i ON i.id = v.id
"""
AIRPORT_RECORD_SQL = f"""
SELECT v.id, v.name, CASE WHEN i.id IS NOT NULL THEN i.city ELSE '' END AS city,
       CASE WHEN i.id IS NOT NULL THEN i.code ELSE '' END AS code
FROM {_VERTICES} v LEFT JOIN {_SIDE} i ON i.id = v.id
"""
CITY_SENTENCE_SQL = f"SELECT v.id, v.name || ' is in ' || i.city AS text FROM {_VERTICES} v JOIN {_SIDE} i ON i.id = v.id"
CITY_SENTENCE_ALL_SQL = f"""
SELECT v.id, CASE WHEN i.id IS NOT NULL THEN v.name || ' is in ' || i.city
                  ELSE v.name || ' is in an unknown city' END AS text
FROM {_VERTICES} v LEFT JOIN {_SIDE} i ON i.id = v.id
"""
NAME_RESTORE_SQL = f"SELECT id, split_part(name, ':', 1) AS name FROM ({NAME_CITY_SQL})"
IN_NEIGHBORS_SQL = "SELECT src FROM flight WHERE dst = 1"
SHORT_FLIGHT_SUBGRAPH_SQL = "SELECT src, dst, flight_no, dep_ts, minutes FROM flight WHERE minutes <= 90"
REVERSE_FLIGHTS_SQL = "SELECT dst AS src, src AS dst, flight_no, dep_ts, minutes FROM flight"
BIDIRECT_FLIGHTS_SQL = f"SELECT src, dst, flight_no, dep_ts, minutes FROM flight UNION ALL {REVERSE_FLIGHTS_SQL}"
EDGE_EXPORT_SQL = """
SELECT src || '-' || dst || '-' || row_number() OVER (PARTITION BY src, dst ORDER BY dep_ts, flight_no, minutes)
       AS edge_id, src AS source, dst AS target, true AS directed
FROM flight
"""
ROUTE_COUNTS_SQL = f"""
SELECT r.src, r.dst, r.n_flights, s.name AS src_name, d.name AS dst_name
FROM (SELECT src, dst, count(*) AS n_flights FROM flight GROUP BY src, dst) r
JOIN {_VERTICES} s ON s.id = r.src JOIN {_VERTICES} d ON d.id = r.dst
"""
DANGLING_AIRPORTS_SQL = """
SELECT id, count(*) AS n_flights FROM (
  SELECT src AS id FROM flight UNION ALL SELECT dst FROM flight WHERE dst <> src)
WHERE id NOT IN (SELECT airport_id FROM airport) GROUP BY id
"""
DUPLICATE_IDS_SQL = """
SELECT airport_id, count(*) AS n_rows, count(DISTINCT name) AS n_names FROM airport
GROUP BY airport_id HAVING count(*) >= 2
"""
STREAM_AIRPORT_DEGREES_SQL = """
SELECT id, sum(d) AS departures, sum(a) AS arrivals FROM (
  SELECT src AS id, 1 AS d, 0 AS a FROM flight UNION ALL SELECT dst, 0, 1 FROM flight) GROUP BY id
"""
STREAM_DEDUP_SQL = "SELECT DISTINCT src, dst, flight_no, dep_ts, minutes FROM flight"
STREAM_HOURLY_DEPARTURES_SQL = """
SELECT src, date_trunc('hour', dep_ts) AS window_start, count(*) AS n_departures FROM flight GROUP BY 1, 2
"""
