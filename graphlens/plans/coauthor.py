"""Jobs on the co-authorship graph, parsed from a raw text edge list.

``coauthor_lines`` holds the lines of the edge-list file in order.  The
graph is what ``load`` returns: each valid line an edge ``src -> dst`` as
stored, repeats and self-loops kept, vertices the distinct endpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens.operators import components as cc
from graphlens.operators import degrees as dg
from graphlens.operators import triangles as tr
from graphlens.operators.independent_set import independent_set
from graphlens.operators.label_propagation import label_propagation
from graphlens.operators.shortest_paths import shortest_paths
from graphlens.plans.common import job_store, new_run, table
from graphlens.sources.edge_list import (EdgeListLoad, classify_lines, load_classified, load_edge_list,
                                        scan_text_lines)
from graphlens.sources.sinks import indexed_edges, viewer_nodes, write_table


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "coauthor_lines")


def parsed(spark: SparkSession, base_dir: str) -> EdgeListLoad:
    return load_edge_list(lines(spark, base_dir))


def edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed(spark, base_dir).edges


def edge_list_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write edges, vertices, rejected lines and line counts; return the edges.

    The lines are classified once into a written table, and every output is
    derived from it, so the raw text is read and parsed a single time.
    """
    raw = lines(spark, base_dir)
    store = new_run(spark, "coauthor_edge_list_load")
    tagged = write_table(classify_lines(raw), store.path + "/classified")
    load = load_classified(tagged)
    write_table(load.vertices, store.path + "/vertices")
    write_table(load.quarantine, store.path + "/quarantine")
    write_table(load.counts, store.path + "/line_counts")
    return write_table(load.edges, store.path + "/edges")


def scan_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_text_lines(lines(spark, base_dir))


def degree_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: size, degree extremes (ties to the smallest id) and out-degree-one count.

    The out-, in- and total degree tables are tagged and unioned, and every
    figure is a conditional aggregate over that union: one job, one pass.
    """
    e = edges(spark, base_dir)
    tagged = (dg.out_degrees(e).select(F.lit("out").alias("k"), "id", F.col("out_degree").alias("v"))
              .unionByName(dg.in_degrees(e).select(F.lit("in").alias("k"), "id", F.col("in_degree").alias("v")))
              .unionByName(dg.degrees(e).select(F.lit("total").alias("k"), "id", F.col("degree").alias("v"))))

    def top(kind: str, highest: bool = True):
        rank = F.struct(F.col("v") if highest else -F.col("v"), -F.col("id"))
        mine = F.col("k") == kind
        return (F.max_by(F.when(mine, F.col("id")), F.when(mine, rank)),
                (F.max if highest else F.min)(F.when(mine, F.col("v"))))

    mo, mi, mx, mn = top("out"), top("in"), top("total"), top("total", False)
    return tagged.agg(
        F.coalesce(F.sum(F.when(F.col("k") == "out", F.col("v"))), F.lit(0)).cast("long").alias("n_edges"),
        F.count_if(F.col("k") == "total").cast("long").alias("n_vertices"),
        mo[0].alias("max_out_id"), mo[1].alias("max_out_degree"),
        mi[0].alias("max_in_id"), mi[1].alias("max_in_degree"),
        mx[0].alias("max_id"), mx[1].alias("max_degree"),
        mn[0].alias("min_id"), mn[1].alias("min_degree"),
        F.count_if((F.col("k") == "out") & (F.col("v") == 1)).cast("long").alias("n_out_degree_1"))


def degree_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return dg.degree_histogram(dg.degrees(edges(spark, base_dir)))


def degree_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    load = parsed(spark, base_dir)
    return dg.degree_distribution(dg.degree_histogram(dg.degrees(load.edges)), dg.num_vertices(load.vertices))


def degree_bins(spark: SparkSession, base_dir: str, bins: int = 1000) -> DataFrame:
    return dg.degree_bins(dg.degrees(edges(spark, base_dir)), bins)


def hop_paths(spark: SparkSession, base_dir: str, source: int = 0) -> DataFrame:
    raw = lines(spark, base_dir)
    store = job_store(spark, "coauthor_shortest_paths", [raw], {"source": source})
    return store.result(lambda: shortest_paths(load_edge_list(raw).edges, source, store=store))


def components(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = lines(spark, base_dir)
    store = job_store(spark, "coauthor_connected_components", [raw])
    return store.result(lambda: cc.connected_components(load_edge_list(raw).edges, store=store))


def components_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return cc.component_sizes(components(spark, base_dir))


def largest_component(spark: SparkSession, base_dir: str) -> DataFrame:
    return cc.largest_component(components(spark, base_dir))


def viewer_export(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = lines(spark, base_dir)
    load = load_edge_list(raw)
    store = new_run(spark, "coauthor_viewer_export")
    write_table(viewer_nodes(load.vertices), store.path + "/nodes")
    numbered = indexed_edges(load.edges, [F.col("src"), F.col("dst")], path=store.path + "/numbering")
    return write_table(numbered, store.path + "/edges")


def label_communities(spark: SparkSession, base_dir: str, rounds: int = 50) -> DataFrame:
    raw = lines(spark, base_dir)
    store = job_store(spark, "coauthor_label_propagation", [raw], {"rounds": rounds})
    return store.result(lambda: label_propagation(load_edge_list(raw).edges, rounds=rounds, store=store))


def clustering_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.average_clustering(tr.clustering_coefficients(edges(spark, base_dir)))


def independent_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authors of whom no two have written together, and to whom no other author can be added."""
    return independent_set(edges(spark, base_dir))


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what several jobs return, over a view named
# ``coauthor_lines``; tests compare the jobs with them.
_CLEAN = r"""(SELECT line, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS t
  FROM coauthor_lines)"""
_FIELDS = rf"""(SELECT line, t, regexp_split_to_array(regexp_replace(t, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS f
  FROM {_CLEAN})"""
_EDGES = rf"""(SELECT TRY_CAST(f[1] AS BIGINT) AS src, TRY_CAST(f[2] AS BIGINT) AS dst FROM {_FIELDS}
  WHERE NOT starts_with(line, '#') AND NOT regexp_matches(t, '^[ \t]*$') AND len(f) >= 2
    AND regexp_matches(f[1], '^-?[0-9]+$') AND regexp_matches(f[2], '^-?[0-9]+$')
    AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)"""
_DEGREES = f"(SELECT id, count(*) AS degree FROM (SELECT src AS id FROM {_EDGES} UNION ALL SELECT dst FROM {_EDGES}) GROUP BY id)"

EDGE_LIST_LOAD_SQL = f"SELECT src, dst FROM {_EDGES}"
SCAN_LINES_SQL = "SELECT line FROM coauthor_lines WHERE NOT starts_with(line, '#')"
DEGREE_HISTOGRAM_SQL = f"SELECT degree, count(*) AS n_vertices FROM {_DEGREES} GROUP BY degree ORDER BY degree"
DEGREE_DISTRIBUTION_SQL = f"""
SELECT degree, count(*) AS n_vertices, count(*) / (SELECT count(*) FROM {_DEGREES}) AS probability
FROM {_DEGREES} GROUP BY degree ORDER BY degree
"""
DEGREE_BINS_SQL = f"""
WITH d AS {_DEGREES}, s AS (SELECT min(degree) AS lo, max(degree) AS hi FROM d),
b AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(floor((degree - lo) * 1000 / (hi - lo)), 999) END AS bin, lo, hi
      FROM d, s)
SELECT CAST(bin AS BIGINT) AS bin, count(*) AS n_vertices,
       lo + bin * (hi - lo) / 1000.0 AS lower, lo + (bin + 1) * (hi - lo) / 1000.0 AS upper
FROM b GROUP BY bin, lo, hi ORDER BY bin
"""
DEGREE_REPORT_SQL = f"""
WITH e AS {_EDGES}, d AS {_DEGREES},
o AS (SELECT src AS id, count(*) AS c FROM e GROUP BY src),
i AS (SELECT dst AS id, count(*) AS c FROM e GROUP BY dst)
SELECT (SELECT count(*) FROM e) AS n_edges, (SELECT count(*) FROM d) AS n_vertices,
  (SELECT id FROM o ORDER BY c DESC, id LIMIT 1) AS max_out_id, (SELECT max(c) FROM o) AS max_out_degree,
  (SELECT id FROM i ORDER BY c DESC, id LIMIT 1) AS max_in_id, (SELECT max(c) FROM i) AS max_in_degree,
  (SELECT id FROM d ORDER BY degree DESC, id LIMIT 1) AS max_id, (SELECT max(degree) FROM d) AS max_degree,
  (SELECT id FROM d ORDER BY degree, id LIMIT 1) AS min_id, (SELECT min(degree) FROM d) AS min_degree,
  (SELECT count(*) FROM o WHERE c = 1) AS n_out_degree_1
"""
VIEWER_EXPORT_SQL = f"SELECT row_number() OVER (ORDER BY src, dst) - 1 AS edge_id, src, dst FROM {_EDGES}"
_PAIRS = f"(SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM {_EDGES} WHERE src <> dst)"
CLUSTERING_REPORT_SQL = f"""
WITH p AS {_PAIRS},
t AS (SELECT p.a AS x, p.b AS y, q.b AS z FROM p JOIN p q ON q.a = p.b JOIN p r ON r.a = p.a AND r.b = q.b),
c AS (SELECT id, count(*) AS n FROM (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t) GROUP BY id),
d AS (SELECT id, count(*) AS d FROM (SELECT a AS id FROM p UNION ALL SELECT b FROM p) GROUP BY id)
SELECT count(*) AS n_defined, avg(2.0 * coalesce(c.n, 0) / (d.d * (d.d - 1))) AS average
FROM d LEFT JOIN c ON c.id = d.id WHERE d.d >= 2
"""
