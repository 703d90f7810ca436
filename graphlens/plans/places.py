"""Jobs on the place hierarchy: metros -> countries -> continents.

The three-level graph has one vertex per namespaced id (metro ``metro_id``,
country ``10^12 + country_id``, continent ``2*10^12 + continent_id``), an
edge metro -> country per ``metro_country`` row and country -> continent per
``country_continent`` row.  Link rows with a NULL end are quarantined; link
ends missing from their vertex table become vertices of their kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens.functions.ids import ID_SPAN
from graphlens.functions.text import tidied
from graphlens.graph import one_row_per_id
from graphlens.operators import components as cc
from graphlens.operators import degrees as dg
from graphlens.operators import triangles as tr
from graphlens.operators.label_propagation import label_propagation, neighbor_label_votes
from graphlens.operators.ordering import number_rows, preview, top_ranked
from graphlens.operators.pagerank import page_rank
from graphlens.operators.patterns import find_pattern
from graphlens.operators.shortest_paths import shortest_paths
from graphlens.plans.common import job_store, new_run, table
from graphlens.session import lasting_dir
from graphlens.sources.csv_files import read_commented_csv
from graphlens.sources.places import (PlaceGraph, PlaceTables, build_place_graph, load_links, load_vertices,
                                      validate_place_tables)
from graphlens.sources.sinks import upsert, viewer_edges, viewer_nodes, write_table

TABLES = ["metro", "country", "continent", "metro_country", "country_continent"]
KINDS = ["metro", "country", "continent"]

# Viewer style per vertex kind: (kind, fill colour, size in pixels).
KIND_STYLES = [("metro", "blue", 5), ("country", "red", 10), ("continent", "green", 15)]


def place_tables(spark: SparkSession, base_dir: str) -> PlaceTables:
    return PlaceTables(*[table(spark, base_dir, n) for n in TABLES])


def _inputs(t: PlaceTables) -> list[DataFrame]:
    return [t.metro, t.country, t.continent, t.metro_country, t.country_continent]


def place_graph(spark: SparkSession, base_dir: str, levels: int = 3) -> PlaceGraph:
    return build_place_graph(place_tables(spark, base_dir), levels)


def _write_graph(pg: PlaceGraph, folder: str) -> DataFrame:
    write_table(pg.graph.edges, folder + "/edges")
    write_table(pg.quarantine, folder + "/quarantine")
    return write_table(pg.graph.vertices, folder + "/vertices")


def graph_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write vertices, edges and quarantined links; return the vertex table."""
    return _write_graph(place_graph(spark, base_dir), new_run(spark, "place_graph_build").path)


def clean_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the graph with tidied vertex names and unchanged links; return the vertex table."""
    pg = place_graph(spark, base_dir)
    return _write_graph(PlaceGraph(pg.graph.map_vertices({"name": tidied("name")}), pg.quarantine), new_run(spark, "place_graph_clean_names").path)


# A metro that lies in two countries on different continents.
ON_TWO_CONTINENTS = ({"m": "metro", "c1": "country", "c2": "country", "k1": "continent", "k2": "continent"},
                     [("m", "c1"), ("m", "c2"), ("c1", "k1"), ("c2", "k2")])


def pattern_search(spark: SparkSession, base_dir: str, kinds: dict[str, str | None] | None = None,
                   links: list[tuple[str, str]] | None = None) -> DataFrame:
    """Every spot of the graph that fits a pattern, by default metros on two continents."""
    if kinds is None:
        kinds, links = ON_TWO_CONTINENTS
    return find_pattern(place_graph(spark, base_dir).graph, kinds, links or [])


# Fields of the files that hold the place tables, in their order.
FILE_FIELDS = {
    "metro": "metro_id bigint, name string, population bigint",
    "country": "country_id bigint, name string",
    "continent": "continent_id bigint, name string",
    "metro_country": "metro_id bigint, country_id bigint",
    "country_continent": "country_id bigint, continent_id bigint",
}


def graph_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the graph from ``{table}.csv`` files, write its tables and return the vertices."""
    t = PlaceTables(*[read_commented_csv(spark, f"{folder}/{n}.csv", FILE_FIELDS[n]) for n in TABLES])
    return _write_graph(build_place_graph(t, 3), new_run(spark, "place_graph_from_files").path)


def country_degree_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    g = place_graph(spark, base_dir, levels=2).graph
    countries = g.vertices.where(F.col("kind") == "country")
    return dg.degree_histogram(dg.degree_sequence(dg.degrees(g.edges), countries))


def country_degree_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    g = place_graph(spark, base_dir, levels=2).graph
    countries = g.vertices.where(F.col("kind") == "country")
    hist = dg.degree_histogram(dg.degree_sequence(dg.degrees(g.edges), countries))
    return dg.degree_distribution(hist, dg.num_vertices(countries))


def _graph_job(spark, base_dir, job, params=None):
    t = place_tables(spark, base_dir)
    return build_place_graph(t, 3).graph, job_store(spark, job, _inputs(t), params)


def components(spark: SparkSession, base_dir: str) -> DataFrame:
    g, store = _graph_job(spark, base_dir, "place_connected_components")
    return store.result(lambda: cc.connected_components(g.edges, g.vertices, store=store))


def components_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return cc.component_sizes(components(spark, base_dir))


def hop_paths(spark: SparkSession, base_dir: str, source: int = 0) -> DataFrame:
    g, store = _graph_job(spark, base_dir, "place_shortest_paths", {"source": source})
    return store.result(lambda: shortest_paths(g.edges, source, g.vertices, store=store))


def page_rank_top(spark: SparkSession, base_dir: str, k: int = 10, tol: float = 0.001) -> DataFrame:
    g, store = _graph_job(spark, base_dir, "place_page_rank", {"tol": tol})
    ranks = store.result(lambda: page_rank(g.edges, g.vertices, tol=tol, store=store))
    return (top_ranked(ranks, k).join(g.vertices.select("id", "kind", "name"), "id")
            .select("id", "rank", "kind", "name").orderBy(F.desc("rank"), "id"))


def label_communities(spark: SparkSession, base_dir: str, rounds: int = 50) -> DataFrame:
    g, store = _graph_job(spark, base_dir, "place_label_propagation", {"rounds": rounds})
    return store.result(lambda: label_propagation(g.edges, g.vertices, rounds=rounds, store=store))


def label_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Votes for each neighbouring label, every vertex labelled with its own id."""
    g = place_graph(spark, base_dir).graph
    labels = write_table(g.vertices.select("id", F.col("id").alias("label")), new_run(spark, "place_own_labels").path)
    return neighbor_label_votes(g.edges, labels)


def clustering_report(spark: SparkSession, base_dir: str) -> DataFrame:
    g = place_graph(spark, base_dir).graph
    return tr.average_clustering(tr.clustering_coefficients(g.edges, g.vertices))


def viewer_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write node and edge tables styled by kind; return the node table."""
    t = place_tables(spark, base_dir)
    g = build_place_graph(t, 3).graph
    store = new_run(spark, "place_viewer_export")
    styles = spark.createDataFrame(KIND_STYLES, "kind string, fill_color string, size_px bigint")
    write_table(viewer_edges(g.edges, path=store.path + "/numbering"), store.path + "/edges")
    return write_table(viewer_nodes(g.vertices, styles), store.path + "/nodes")


def metro_vertices_as_stored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metro rows as typed vertices, repeats kept; keys outside the id span fail the job."""
    return load_vertices(table(spark, base_dir, "metro"), "metro_id", "metro", population="population")


def metro_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metro-country links as edges; writes the quarantined rows with a NULL end."""
    mc = table(spark, base_dir, "metro_country")
    links = load_links(mc, "metro_country", "metro_id", "metro", "country_id", "country")
    store = new_run(spark, "place_metro_links")
    write_table(links.quarantine, store.path + "/quarantine")
    return write_table(links.edges, store.path + "/edges")


def vertex_lookup(spark: SparkSession, base_dir: str, vertex: int = ID_SPAN + 8) -> DataFrame:
    return place_graph(spark, base_dir).graph.vertex(vertex)


def metro_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """One vertex per metro id of the metro table: ``(id, name, population)``."""
    v = metro_vertices_as_stored(spark, base_dir).select("id", "name", "population")
    return one_row_per_id(v)


def large_metros(spark: SparkSession, base_dir: str, min_population: int = 1_000_000) -> DataFrame:
    return metro_vertices(spark, base_dir).where(F.col("population") >= min_population)


def metros_by_population(spark: SparkSession, base_dir: str) -> DataFrame:
    metro = table(spark, base_dir, "metro")
    store = job_store(spark, "metros_by_population", [metro])
    numbered = number_rows(metro_vertices(spark, base_dir),
                           [F.desc_nulls_last("population"), F.asc("id")], name="position", start=1,
                           path=store.path + "/numbering")
    return numbered.select("position", "id", "name", "population").orderBy("position")


def count_vertices_by_kind(spark: SparkSession, base_dir: str) -> DataFrame:
    v = place_graph(spark, base_dir).graph.vertices
    counts = v.groupBy("kind").agg(F.count(F.lit(1)).alias("n_vertices"))
    kinds = spark.createDataFrame([(k,) for k in KINDS], "kind string")
    return kinds.join(counts, "kind", "left").select(
        "kind", F.coalesce("n_vertices", F.lit(0)).cast("long").alias("n_vertices"))


def vertex_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    return preview(place_graph(spark, base_dir).graph.vertices, n, "id")


def continent_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct metros and their total population reaching each continent."""
    g = place_graph(spark, base_dir).graph
    kinds = g.vertices.select("id", "kind")
    e = g.edges.select("src", "dst")
    mc = e.join(kinds.withColumnsRenamed({"id": "src", "kind": "sk"}), "src") \
        .join(kinds.withColumnsRenamed({"id": "dst", "kind": "dk"}), "dst") \
        .where((F.col("sk") == "metro") & (F.col("dk") == "country")) \
        .select(F.col("src").alias("metro"), F.col("dst").alias("country"))
    cc_ = e.join(kinds.withColumnsRenamed({"id": "src", "kind": "sk"}), "src") \
        .join(kinds.withColumnsRenamed({"id": "dst", "kind": "dk"}), "dst") \
        .where((F.col("sk") == "country") & (F.col("dk") == "continent")) \
        .select(F.col("src").alias("country"), F.col("dst").alias("continent"))
    reach = mc.distinct().join(cc_.distinct(), "country").select("continent", "metro").distinct()
    pops = g.vertices.where(F.col("kind") == "metro").select(F.col("id").alias("metro"), "population")
    per = reach.join(pops, "metro").groupBy("continent").agg(
        F.count(F.lit(1)).alias("n_metros"), F.sum("population").alias("population"))
    conts = g.vertices.where(F.col("kind") == "continent").select(F.col("id").alias("continent"), "name")
    return conts.join(per, "continent", "left").select(
        F.col("continent").alias("id"), "name",
        F.coalesce("n_metros", F.lit(0)).cast("long").alias("n_metros"),
        F.coalesce("population", F.lit(0)).cast("long").alias("population"))


def country_metro_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    g = place_graph(spark, base_dir).graph
    kinds = g.vertices.select("id", "kind")
    e = g.edges.select("src", "dst").join(kinds.withColumnsRenamed({"id": "src", "kind": "sk"}), "src")
    metros = (e.where(F.col("sk") == "metro").groupBy(F.col("dst").alias("id"))
              .agg(F.count_distinct("src").alias("n_metros")))
    cont = (e.where(F.col("sk") == "country").groupBy(F.col("src").alias("id"))
            .agg(F.min("dst").alias("continent")))
    names = g.vertices.select(F.col("id").alias("continent"), F.col("name").alias("continent_name"))
    countries = g.vertices.where(F.col("kind") == "country").select("id", "name")
    return (countries.join(metros, "id", "left").join(cont, "id", "left").join(names, "continent", "left")
            .select("id", "name", F.coalesce("n_metros", F.lit(0)).cast("long").alias("n_metros"),
                    "continent", "continent_name")
            .orderBy(F.desc("n_metros"), "id"))


def vertex_merge(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the place vertices into a lasting keyed table twice; the second merge is a no-op.

    The table is the one at ``target``, by default one kept for deliveries to
    ``base_dir``.  Vertices of earlier deliveries stay in it.
    """
    vertices = write_table(place_graph(spark, base_dir).graph.vertices, new_run(spark, "place_vertex_merge_source").path)
    target = target or lasting_dir(spark, "place_vertex_merge", base_dir)
    upsert(vertices, target)
    return upsert(vertices, target)


def graph_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_place_tables(place_tables(spark, base_dir))


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what several jobs return, over views named after
# the tables; tests compare the jobs with them.
def _vertices_sql(levels: int) -> str:
    loaded = ["SELECT metro_id AS id, 'metro' AS kind, name, population FROM metro",
              "SELECT 1000000000000 + country_id, 'country', name, NULL FROM country"]
    ends = ["SELECT metro_id AS id, 'metro' AS kind FROM metro_country WHERE metro_id IS NOT NULL AND country_id IS NOT NULL",
            "SELECT 1000000000000 + country_id, 'country' FROM metro_country "
            "WHERE metro_id IS NOT NULL AND country_id IS NOT NULL"]
    if levels >= 3:
        loaded.append("SELECT 2000000000000 + continent_id, 'continent', name, NULL FROM continent")
        ends += ["SELECT 1000000000000 + country_id, 'country' FROM country_continent "
                 "WHERE country_id IS NOT NULL AND continent_id IS NOT NULL",
                 "SELECT 2000000000000 + continent_id, 'continent' FROM country_continent "
                 "WHERE country_id IS NOT NULL AND continent_id IS NOT NULL"]
    best = (f"(SELECT id, kind, name, population FROM (SELECT *, row_number() OVER (PARTITION BY id "
            f"ORDER BY name NULLS FIRST, population NULLS FIRST) AS rn FROM ({' UNION ALL '.join(loaded)})) "
            f"WHERE rn = 1)")
    return (f"(SELECT * FROM {best} UNION ALL SELECT DISTINCT id, kind, CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT) "
            f"FROM ({' UNION ALL '.join(ends)}) WHERE id NOT IN (SELECT id FROM {best}))")


def _edges_sql(levels: int) -> str:
    e = ("SELECT metro_id AS src, 1000000000000 + country_id AS dst, CAST(1 AS BIGINT) AS weight FROM metro_country "
         "WHERE metro_id IS NOT NULL AND country_id IS NOT NULL")
    if levels >= 3:
        e += (" UNION ALL SELECT 1000000000000 + country_id, 2000000000000 + continent_id, 1 FROM country_continent "
              "WHERE country_id IS NOT NULL AND continent_id IS NOT NULL")
    return f"({e})"


_V3, _E3, _V2, _E2 = _vertices_sql(3), _edges_sql(3), _vertices_sql(2), _edges_sql(2)
_COUNTRY_DEGREES = f"""(SELECT d.id, d.degree FROM
  (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM {_E2} UNION ALL SELECT dst FROM {_E2}) GROUP BY id) d
  JOIN {_V2} v ON v.id = d.id WHERE v.kind = 'country')"""
_METROS = """(SELECT id, name, population FROM (SELECT metro_id AS id, name, population, row_number() OVER (
  PARTITION BY metro_id ORDER BY name NULLS FIRST, population NULLS FIRST) AS rn FROM metro) WHERE rn = 1)"""

GRAPH_BUILD_SQL = f"SELECT id, kind, name, population FROM {_V3}"
COUNTRY_DEGREE_HISTOGRAM_SQL = f"SELECT degree, count(*) AS n_vertices FROM {_COUNTRY_DEGREES} GROUP BY degree ORDER BY degree"
COUNTRY_DEGREE_DISTRIBUTION_SQL = f"""
SELECT degree, count(*) AS n_vertices,
       count(*) / (SELECT count(*) FROM {_V2} WHERE kind = 'country') AS probability
FROM {_COUNTRY_DEGREES} GROUP BY degree ORDER BY degree
"""
METRO_VERTICES_AS_STORED_SQL = "SELECT metro_id AS id, 'metro' AS kind, name, population FROM metro"
METRO_LINKS_SQL = ("SELECT metro_id AS src, 1000000000000 + country_id AS dst, CAST(1 AS BIGINT) AS weight "
                   "FROM metro_country WHERE metro_id IS NOT NULL AND country_id IS NOT NULL")
VERTEX_LOOKUP_SQL = f"SELECT * FROM {_V3} WHERE id = 1000000000008"
LARGE_METROS_SQL = f"SELECT * FROM {_METROS} WHERE population >= 1000000"
METROS_BY_POPULATION_SQL = f"""
SELECT row_number() OVER (ORDER BY population DESC NULLS LAST, id) AS position, id, name, population FROM {_METROS}
"""
COUNT_VERTICES_BY_KIND_SQL = f"""
SELECT k.kind, count(v.id) AS n_vertices FROM (VALUES ('metro'), ('country'), ('continent')) k(kind)
LEFT JOIN {_V3} v ON v.kind = k.kind GROUP BY k.kind
"""
VERTEX_PREVIEW_SQL = f"SELECT * FROM {_V3} ORDER BY id LIMIT 5"
CONTINENT_POPULATION_SQL = f"""
WITH v AS {_V3}, e AS {_E3},
mc AS (SELECT DISTINCT e.src AS metro, e.dst AS country FROM e JOIN v s ON s.id = e.src AND s.kind = 'metro'
       JOIN v d ON d.id = e.dst AND d.kind = 'country'),
cc AS (SELECT DISTINCT e.src AS country, e.dst AS continent FROM e JOIN v s ON s.id = e.src AND s.kind = 'country'
       JOIN v d ON d.id = e.dst AND d.kind = 'continent'),
r AS (SELECT DISTINCT cc.continent, mc.metro FROM mc JOIN cc ON cc.country = mc.country)
SELECT c.id, c.name, count(r.metro) AS n_metros, coalesce(sum(m.population), 0) AS population
FROM v c LEFT JOIN r ON r.continent = c.id LEFT JOIN v m ON m.id = r.metro
WHERE c.kind = 'continent' GROUP BY c.id, c.name
"""
COUNTRY_METRO_COUNTS_SQL = f"""
WITH v AS {_V3}, e AS {_E3}
SELECT c.id, c.name,
  (SELECT count(DISTINCT e.src) FROM e JOIN v m ON m.id = e.src AND m.kind = 'metro' WHERE e.dst = c.id) AS n_metros,
  (SELECT min(e.dst) FROM e WHERE e.src = c.id) AS continent,
  (SELECT name FROM v WHERE id = (SELECT min(e.dst) FROM e WHERE e.src = c.id)) AS continent_name
FROM v c WHERE c.kind = 'country' ORDER BY n_metros DESC, c.id
"""
VERTEX_MERGE_SQL = GRAPH_BUILD_SQL
GRAPH_VALIDATION_SQL = """
SELECT * FROM (
  SELECT 'continent' AS table_name, 'repeated_id' AS problem, count(*) - count(DISTINCT continent_id) AS n_rows FROM continent
  UNION ALL SELECT 'country', 'repeated_id', count(*) - count(DISTINCT country_id) FROM country
  UNION ALL SELECT 'metro', 'repeated_id', count(*) - count(DISTINCT metro_id) FROM metro
  UNION ALL SELECT 'metro_country', 'null_end', count(*) FROM metro_country WHERE metro_id IS NULL OR country_id IS NULL
  UNION ALL SELECT 'country_continent', 'null_end', count(*) FROM country_continent
            WHERE country_id IS NULL OR continent_id IS NULL
  UNION ALL SELECT 'metro_country', 'unknown_end', count(*) FROM metro_country
            WHERE metro_id IS NOT NULL AND country_id IS NOT NULL
              AND (metro_id NOT IN (SELECT metro_id FROM metro) OR country_id NOT IN (SELECT country_id FROM country))
  UNION ALL SELECT 'country_continent', 'unknown_end', count(*) FROM country_continent
            WHERE country_id IS NOT NULL AND continent_id IS NOT NULL
              AND (country_id NOT IN (SELECT country_id FROM country)
                   OR continent_id NOT IN (SELECT continent_id FROM continent))
  UNION ALL SELECT 'continent', 'exact_repeat', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM continent)) FROM continent
  UNION ALL SELECT 'country', 'exact_repeat', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM country)) FROM country
  UNION ALL SELECT 'metro', 'exact_repeat', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM metro)) FROM metro
  UNION ALL SELECT 'metro_country', 'exact_repeat',
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM metro_country)) FROM metro_country
  UNION ALL SELECT 'country_continent', 'exact_repeat',
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM country_continent)) FROM country_continent
) WHERE n_rows > 0
"""
COMPONENTS_REPORT_SQL = f"""
WITH RECURSIVE e AS {_E3}, v AS {_V3},
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
r(id, label) AS (SELECT id, id FROM v UNION SELECT u.b, r.label FROM r JOIN u ON u.a = r.id)
SELECT component, count(*) AS size FROM (SELECT id, min(label) AS component FROM r GROUP BY id)
GROUP BY component ORDER BY size, component
"""
CLUSTERING_REPORT_SQL = f"""
WITH p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM {_E3} WHERE src <> dst),
t AS (SELECT p.a AS x, p.b AS y, q.b AS z FROM p JOIN p q ON q.a = p.b JOIN p r ON r.a = p.a AND r.b = q.b),
c AS (SELECT id, count(*) AS n FROM (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t) GROUP BY id),
d AS (SELECT id, count(*) AS d FROM (SELECT a AS id FROM p UNION ALL SELECT b FROM p) GROUP BY id)
SELECT count(*) AS n_defined, avg(2.0 * coalesce(c.n, 0) / (d.d * (d.d - 1))) AS average
FROM d LEFT JOIN c ON c.id = d.id WHERE d.d >= 2
"""
VIEWER_EXPORT_SQL = f"""
SELECT id, name AS label, kind AS ui_class,
       CASE kind WHEN 'metro' THEN 'blue' WHEN 'country' THEN 'red' WHEN 'continent' THEN 'green' END AS fill_color,
       CASE kind WHEN 'metro' THEN 5 WHEN 'country' THEN 10 WHEN 'continent' THEN 15 END AS size_px
FROM {_V3}
"""
