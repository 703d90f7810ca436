"""Jobs on the social graph.

The social graph is the ``social_edge`` table taken as stored: each row a
directed edge ``src -> dst`` (repeats and self-loops included), its vertices
the distinct endpoints.  Algorithms that need an undirected simple graph
(triangles, clustering) say so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens.graph import Graph, endpoints
from graphlens.operators import components as cc
from graphlens.operators import degrees as dg
from graphlens.operators import triangles as tr
from graphlens.operators.label_propagation import (community_separation, community_sizes, label_propagation,
                                                   neighbor_label_votes)
from graphlens.operators.cores import core_numbers
from graphlens.operators.ordering import top_ranked
from graphlens.operators.pagerank import normalize_ranks, page_rank
from graphlens.operators.reach import reach
from graphlens.operators.shortest_paths import shortest_paths
from graphlens.operators.truss import truss_numbers
from graphlens.operators.sketches import approx_distinct, approx_quantiles
from graphlens.plans.common import job_store, new_run, table
from graphlens.sources.sinks import indexed_edges, viewer_nodes, write_table


def social_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "social_edge").select("src", "dst")


def graph_size(spark: SparkSession, base_dir: str) -> DataFrame:
    e = social_edges(spark, base_dir)
    n_v = dg.num_vertices(endpoints(e)).select("n_vertices").scalar()
    return dg.num_edges(e).select(F.col("n_edges").cast("long"), n_v.cast("long").alias("n_vertices"))


def out_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    return dg.out_degrees(social_edges(spark, base_dir))


def in_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    return dg.in_degrees(social_edges(spark, base_dir))


def degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    return dg.degrees(social_edges(spark, base_dir))


def max_degree_vertex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three rows: the top vertex by out-, in- and total degree."""
    e = social_edges(spark, base_dir)
    parts = [
        dg.extreme_vertex(dg.out_degrees(e).withColumnRenamed("out_degree", "degree")).select(
            F.lit("out").alias("measure"), "id", "degree"),
        dg.extreme_vertex(dg.in_degrees(e).withColumnRenamed("in_degree", "degree")).select(
            F.lit("in").alias("measure"), "id", "degree"),
        dg.extreme_vertex(dg.degrees(e)).select(F.lit("total").alias("measure"), "id", "degree"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def min_degree_vertex(spark: SparkSession, base_dir: str) -> DataFrame:
    return dg.extreme_vertex(dg.degrees(social_edges(spark, base_dir)), highest=False)


def count_low_degree(spark: SparkSession, base_dir: str, k: int = 1) -> DataFrame:
    return dg.count_low_degree(dg.out_degrees(social_edges(spark, base_dir)), k)


def degree_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return dg.degree_histogram(dg.degrees(social_edges(spark, base_dir)))


def degree_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    e = social_edges(spark, base_dir)
    return dg.degree_distribution(dg.degree_histogram(dg.degrees(e)), dg.num_vertices(endpoints(e)))


def degree_bins(spark: SparkSession, base_dir: str, bins: int = 1000) -> DataFrame:
    return dg.degree_bins(dg.degrees(social_edges(spark, base_dir)), bins)


def degree_quantiles(spark: SparkSession, base_dir: str,
                     probabilities: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Approximate degree quantiles (rank error far below 1% of the vertices)."""
    return approx_quantiles(dg.degrees(social_edges(spark, base_dir)), "degree", probabilities)


def approx_vertex_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-pass HyperLogLog++ estimate of the number of distinct vertices."""
    e = social_edges(spark, base_dir)
    ids = e.select(F.explode(F.array("src", "dst")).alias("id"))
    return approx_distinct(ids, "id", rsd=0.005)


def out_neighbors(spark: SparkSession, base_dir: str, v: int = 0) -> DataFrame:
    return Graph.from_edges(social_edges(spark, base_dir)).out_neighbors(v)


def in_neighbors(spark: SparkSession, base_dir: str, v: int = 0) -> DataFrame:
    return Graph.from_edges(social_edges(spark, base_dir)).in_neighbors(v)


def viewer_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write node and edge tables; return the edges numbered 0..n-1 in (src, dst) order."""
    e = social_edges(spark, base_dir)
    store = new_run(spark, "social_viewer_export")
    write_table(viewer_nodes(endpoints(e)), store.path + "/nodes")
    numbered = indexed_edges(e, [F.col("src"), F.col("dst")], path=store.path + "/numbering")
    return write_table(numbered, store.path + "/edges")


# ---------------------------------------------------------------- PageRank
def page_rank_ranks(spark: SparkSession, base_dir: str, tol: float = 0.001) -> DataFrame:
    e = social_edges(spark, base_dir)
    store = job_store(spark, "social_page_rank", [e], {"tol": tol})
    return store.result(lambda: page_rank(e, tol=tol, store=store))


def page_rank_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_ranks(page_rank_ranks(spark, base_dir))


def top_ranked_vertices(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return top_ranked(page_rank_ranks(spark, base_dir), k)


# ---------------------------------------------------------------- communities
def label_communities(spark: SparkSession, base_dir: str, rounds: int = 50) -> DataFrame:
    e = social_edges(spark, base_dir)
    store = job_store(spark, "social_label_propagation", [e], {"rounds": rounds})
    return store.result(lambda: label_propagation(e, rounds=rounds, store=store))


def label_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    e = social_edges(spark, base_dir)
    # written labels let adaptive execution split the join at a user with very many edges
    labels = write_table(endpoints(e).select("id", F.col("id").alias("label")), new_run(spark, "social_own_labels").path)
    return neighbor_label_votes(e, labels)


def communities_by_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return community_sizes(label_communities(spark, base_dir))


def community_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, inner and leaving edges, and share of the modularity of each community."""
    return community_separation(social_edges(spark, base_dir), label_communities(spark, base_dir))


def core_depths(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(id, core)``: how deep each user sits in the densely linked core of the graph."""
    e = social_edges(spark, base_dir)
    store = job_store(spark, "social_core_numbers", [e])
    return store.result(lambda: core_numbers(e, store=store))


def truss_depths(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(a, b, truss)``: how firmly each friendship sits in a circle of mutual friends."""
    e = social_edges(spark, base_dir)
    store = job_store(spark, "social_truss_numbers", [e])
    return store.result(lambda: truss_numbers(e, store=store))


# ---------------------------------------------------------------- paths
def reach_by_steps(spark: SparkSession, base_dir: str, max_steps: int = 4) -> DataFrame:
    """``(id, steps, estimate)``: about how many users each user reaches over 1, 2, ... friendships."""
    e = social_edges(spark, base_dir)
    store = job_store(spark, "social_reach", [e], {"max_steps": max_steps})
    return store.result(lambda: reach(e, max_steps, store=store))


def hop_paths(spark: SparkSession, base_dir: str, source: int = 0) -> DataFrame:
    e = social_edges(spark, base_dir)
    store = job_store(spark, "social_shortest_paths", [e], {"source": source})
    return store.result(lambda: shortest_paths(e, source, store=store))


# ---------------------------------------------------------------- components
def components(spark: SparkSession, base_dir: str) -> DataFrame:
    e = social_edges(spark, base_dir)
    store = job_store(spark, "social_connected_components", [e])
    return store.result(lambda: cc.connected_components(e, store=store))


def component_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return cc.component_count(components(spark, base_dir))


def component_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return cc.component_ids(components(spark, base_dir))


def component_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return cc.component_sizes(components(spark, base_dir))


def largest_component(spark: SparkSession, base_dir: str) -> DataFrame:
    return cc.largest_component(components(spark, base_dir))


# ---------------------------------------------------------------- triangles
def triangle_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.triangle_count(social_edges(spark, base_dir))


def triangle_count_ascending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triangles of the sub-graph of rows stored low id first; all vertices kept."""
    e = social_edges(spark, base_dir)
    sub = Graph.from_edges(e).subgraph(F.col("src") < F.col("dst"))
    return tr.triangle_count(sub.edges, sub.vertices)


def approx_triangle_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total triangles, counted exactly by the oriented path join (zero error)."""
    t = tr.triangles(social_edges(spark, base_dir))
    return t.agg(F.count(F.lit(1)).cast("double").alias("estimate"))


def clustering_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.clustering_coefficients(social_edges(spark, base_dir))


def defined_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.defined_coefficients(clustering_coefficients(spark, base_dir))


def average_clustering(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.average_clustering(clustering_coefficients(spark, base_dir))


def triangles_with_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    e = social_edges(spark, base_dir)
    return tr.triangle_count(e).join(dg.degrees(e), "id").select("id", "triangles", "degree")


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what several jobs return, over a view named
# ``social_edge``; tests compare the jobs with them.
_ENDS = "(SELECT src AS id FROM social_edge UNION ALL SELECT dst AS id FROM social_edge)"
_DEGREES = f"(SELECT id, count(*) AS degree FROM {_ENDS} GROUP BY id)"

GRAPH_SIZE_SQL = f"""
SELECT (SELECT count(*) FROM social_edge) AS n_edges,
       (SELECT count(DISTINCT id) FROM {_ENDS}) AS n_vertices
"""
OUT_DEGREES_SQL = "SELECT src AS id, count(*) AS out_degree FROM social_edge GROUP BY src"
IN_DEGREES_SQL = "SELECT dst AS id, count(*) AS in_degree FROM social_edge GROUP BY dst"
DEGREES_SQL = f"SELECT id, degree FROM {_DEGREES}"
MAX_DEGREE_VERTEX_SQL = f"""
SELECT * FROM (SELECT 'out' AS measure, src AS id, count(*) AS degree FROM social_edge GROUP BY src
               ORDER BY degree DESC, id LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'in', dst, count(*) AS degree FROM social_edge GROUP BY dst ORDER BY degree DESC, dst LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'total', id, degree FROM {_DEGREES} ORDER BY degree DESC, id LIMIT 1)
"""
MIN_DEGREE_VERTEX_SQL = f"SELECT id, degree FROM {_DEGREES} ORDER BY degree, id LIMIT 1"
COUNT_LOW_DEGREE_SQL = """
SELECT CAST(1 AS BIGINT) AS k, count(*) AS n_vertices
FROM (SELECT src, count(*) AS d FROM social_edge GROUP BY src) WHERE d BETWEEN 1 AND 1
"""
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
OUT_NEIGHBORS_SQL = "SELECT dst FROM social_edge WHERE src = 0"
IN_NEIGHBORS_SQL = "SELECT src FROM social_edge WHERE dst = 0"
NEIGHBOR_LABEL_VOTES_SQL = """
SELECT id, label, count(*) AS votes FROM (
  SELECT dst AS id, src AS label FROM social_edge UNION ALL SELECT src AS id, dst AS label FROM social_edge)
GROUP BY id, label
"""
VIEWER_EXPORT_SQL = "SELECT row_number() OVER (ORDER BY src, dst) - 1 AS edge_id, src, dst FROM social_edge"
_PAIRS = ("(SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM social_edge WHERE src <> dst)")
_TRIANGLES = f"""(SELECT p.a AS x, p.b AS y, q.b AS z FROM {_PAIRS} p JOIN {_PAIRS} q ON q.a = p.b
                  JOIN {_PAIRS} r ON r.a = p.a AND r.b = q.b)"""
_TRIANGLE_COUNT = f"""(SELECT v.id, count(t.c) AS triangles
   FROM (SELECT DISTINCT id FROM {_ENDS}) v
   LEFT JOIN (SELECT x AS c FROM {_TRIANGLES} UNION ALL SELECT y FROM {_TRIANGLES} UNION ALL
              SELECT z FROM {_TRIANGLES}) t ON t.c = v.id GROUP BY v.id)"""
TRIANGLE_COUNT_SQL = f"SELECT id, triangles FROM {_TRIANGLE_COUNT}"
APPROX_TRIANGLE_TOTAL_SQL = f"SELECT CAST(count(*) AS DOUBLE) AS estimate FROM {_TRIANGLES}"
_SIMPLE_DEGREE = f"(SELECT id, count(*) AS d FROM (SELECT a AS id FROM {_PAIRS} UNION ALL SELECT b FROM {_PAIRS}) GROUP BY id)"
CLUSTERING_COEFFICIENTS_SQL = f"""
SELECT t.id, CASE WHEN coalesce(s.d, 0) >= 2 THEN 2.0 * t.triangles / (s.d * (s.d - 1)) END AS coefficient
FROM {_TRIANGLE_COUNT} t LEFT JOIN {_SIMPLE_DEGREE} s ON s.id = t.id
"""
DEFINED_COEFFICIENTS_SQL = f"SELECT * FROM ({CLUSTERING_COEFFICIENTS_SQL}) WHERE coefficient IS NOT NULL"
AVERAGE_CLUSTERING_SQL = f"SELECT count(coefficient) AS n_defined, avg(coefficient) AS average FROM ({CLUSTERING_COEFFICIENTS_SQL})"
TRIANGLES_WITH_DEGREE_SQL = f"SELECT t.id, t.triangles, d.degree FROM {_TRIANGLE_COUNT} t JOIN {_DEGREES} d ON d.id = t.id"
STREAM_DEGREES_SQL = DEGREES_SQL
