"""Degree statistics: counts, degrees, extremes, histograms and bins.

All are aggregations over the edge table with map-side partial counting, so
a hub vertex that ends a third of all edges still costs one small partial
count per task.  Vertices of degree zero have no row in a degree table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def num_edges(edges: DataFrame) -> DataFrame:
    return edges.agg(F.count(F.lit(1)).alias("n_edges"))


def num_vertices(vertices: DataFrame) -> DataFrame:
    return vertices.agg(F.count(F.lit(1)).alias("n_vertices"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_degree)`` for every vertex with an outgoing edge; repeats count."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree)`` for every vertex with an incoming edge; repeats count."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def degrees(edges: DataFrame) -> DataFrame:
    """``(id, degree)``: in plus out; a self-loop adds 2."""
    return (edges.select(F.explode(F.array("src", "dst")).alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("degree")))


def with_zero_degrees(deg: DataFrame, vertices: DataFrame, column: str = "degree") -> DataFrame:
    """Add the vertices missing from a degree table with degree 0."""
    return vertices.select("id").join(deg, "id", "left") \
        .select("id", F.coalesce(F.col(column), F.lit(0)).cast("long").alias(column))


def extreme_vertex(deg: DataFrame, column: str = "degree", highest: bool = True) -> DataFrame:
    """The vertex with the highest (or lowest) value; ties go to the smallest id."""
    order = F.desc(column) if highest else F.asc(column)
    return deg.orderBy(order, F.asc("id")).limit(1)


def count_low_degree(out_deg: DataFrame, k: int = 1, column: str = "out_degree") -> DataFrame:
    """``(k, n_vertices)``: vertices with ``1 <= degree <= k``."""
    return out_deg.agg(F.count_if((F.col(column) >= 1) & (F.col(column) <= k)).alias("n_vertices")) \
        .select(F.lit(k).cast("long").alias("k"), F.col("n_vertices").cast("long"))


def count_vertices_where(vertices: DataFrame, predicate: Column) -> DataFrame:
    return vertices.agg(F.count_if(predicate).cast("long").alias("n_vertices"))


def degree_sequence(deg: DataFrame, scope: DataFrame) -> DataFrame:
    """Degrees of the vertices in ``scope`` (a frame with ``id``), taken from the whole graph."""
    return deg.join(scope.select("id"), "id", "left_semi")


def degree_histogram(deg: DataFrame, column: str = "degree") -> DataFrame:
    """``(degree, n_vertices)`` ascending by degree."""
    return (deg.groupBy(F.col(column).alias("degree"))
            .agg(F.count(F.lit(1)).alias("n_vertices"))
            .orderBy("degree"))


def degree_distribution(hist: DataFrame, n_scope: DataFrame) -> DataFrame:
    """Histogram rows with ``probability = n_vertices / n``.

    ``n_scope`` is a one-row frame holding the number of vertices in scope;
    it enters as a scalar subquery, so no join or driver round trip is needed.
    """
    n = n_scope.select(F.col(n_scope.columns[0]).cast("double")).scalar()
    return hist.select("degree", "n_vertices",
                       F.try_divide(F.col("n_vertices").cast("double"), n).alias("probability")) \
        .orderBy("degree")


def degree_bins(deg: DataFrame, bins: int, column: str = "degree") -> DataFrame:
    """Equal-width histogram over ``[lo, hi]`` with ``bins`` bins.

    ``bin = min(floor((d - lo) * bins / (hi - lo)), bins - 1)``, zero-based
    and closed on the left, the last bin also on the right; every value falls
    in bin 0 when ``hi = lo``.  Integer arithmetic keeps the bin exact.
    """
    bounds = deg.agg(F.struct(F.min(column).alias("lo"), F.max(column).alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    d = F.col(column).cast("long")
    width = hi - lo
    b = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((d - lo) * F.lit(bins) / width).cast("long"), F.lit(bins - 1)))
    counted = deg.select(b.cast("long").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n_vertices"))
    return counted.select(
        "bin", "n_vertices",
        (lo + F.col("bin") * width / F.lit(float(bins))).cast("double").alias("lower"),
        (lo + (F.col("bin") + 1) * width / F.lit(float(bins))).cast("double").alias("upper"),
    ).orderBy("bin")
