"""Weakly connected components by alternating large-star and small-star rounds.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).  The
working set is a set of undirected pairs stored high id first.  Large-star
links every neighbour above a vertex to the smallest id of its
neighbourhood; small-star links a vertex and its smaller neighbours to the
smallest of them.  Both keep connectivity and the rounds needed grow with
the logarithm of the graph size, not its diameter.  The job stops when the
pairs form disjoint stars (each leaf has one centre and no centre is a
leaf); the centre of each star is then the lowest id of its component.

The rounds do not start from the edges.  First every vertex follows its lowest
neighbour, that one's lowest neighbour and so on to a centre, which gathers most
of a component.  Only the pairs of centres that an edge still links go through
the rounds.  So the edges are aggregated once and looked through once, however
many rounds run.

Each step is a hash aggregation (minimum per vertex, partially combined on
the map side) and an equi-join.  A hub vertex makes one skewed join key in
the large-star step; its minima are written before the join, since adaptive
execution splits a key only where neither side is an aggregation on it.  Every round is written to storage, so
the plan stays small and a stopped job resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from graphlens.graph import bidirect_edges
from graphlens.operators.iteration import RoundLimitExceeded, RoundStore, written
from graphlens.session import remove_path


def _lowest(edges: DataFrame) -> DataFrame:
    """``(id, lowest)`` for every edge end: the lowest id among it and its neighbours."""
    return (bidirect_edges(edges.select("src", "dst")).groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("lowest"))
            .select("id", F.when(F.col("id").isNotNull(), F.least("id", "lowest")).alias("lowest")))


def _centres(lowest: DataFrame, folder: str) -> DataFrame:
    """``(id, centre)``: where each vertex ends that goes on to the lowest neighbour until it is its own.

    Only vertices that are somebody's lowest neighbour are passed on the way,
    so the way is halved in each round on the table of these few alone.
    """
    passed = written(lowest.join(lowest.select(F.col("lowest").alias("id")).distinct(), "id"), folder + "/0")
    r, moved = 0, True
    while moved:
        r += 1
        onward = passed.join(passed.toDF("lowest", "next"), "lowest")
        seen = Observation()
        written(onward.observe(seen, F.count_if(F.col("next") != F.col("lowest")).alias("moved")).select("id", F.col("next").alias("lowest")),
                f"{folder}/{r}")
        passed, moved = lowest.sparkSession.read.parquet(f"{folder}/{r}"), seen.get["moved"] > 0
    return lowest.join(passed.toDF("lowest", "centre"), "lowest").select("id", "centre")


def _between_centres(edges: DataFrame, centres: DataFrame, folder: str) -> DataFrame:
    """Pairs ``(u, v)`` of centres, ``u > v``, of the two ends of an edge.

    Such an edge has an end that does not belong to the largest centre, so only
    the edges of those vertices, often few, are followed.
    """
    largest = centres.groupBy("centre").count().orderBy(F.desc("count"), "centre").first()
    if largest is None:
        return centres.toDF("u", "v")
    outside = written(centres.where(F.col("centre") != largest["centre"]), folder)
    linked = (bidirect_edges(edges.select("src", "dst")).where(F.col("src") != largest["centre"])
              .join(outside.toDF("src", "a"), "src").select("a", "dst").distinct()
              .join(centres.toDF("dst", "b"), "dst").where(F.col("a") != F.col("b")))
    return linked.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()


def _large_star(pairs: DataFrame, folder: str) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = written(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m")), folder)
    return (both.join(m, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    m = pairs.groupBy("u").agg(F.min("v").alias("m"))
    leaves = (pairs.join(m, "u").where(F.col("v") != F.col("m"))
              .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return leaves.unionByName(m.select("u", F.col("m").alias("v"))).distinct()


def _not_stars(pairs: DataFrame) -> int:
    roles = pairs.select(F.col("u").alias("node"), F.lit(1).alias("h"), F.lit(0).alias("l")).unionByName(
        pairs.select(F.col("v").alias("node"), F.lit(0).alias("h"), F.lit(1).alias("l")))
    per_node = roles.groupBy("node").agg(F.sum("h").alias("h"), F.sum("l").alias("l"))
    return per_node.where((F.col("h") > 1) | ((F.col("h") >= 1) & (F.col("l") >= 1))).count()


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         store: RoundStore | None = None, max_rounds: int = 200) -> DataFrame:
    """``(id, component)`` with component the lowest id of the vertex's weak component.

    Vertices default to the edge endpoints; a vertex without edges (or with
    only self-loops) is its own component.  Raises ``RoundLimitExceeded``
    rather than returning a partial answer.
    """
    spark = edges.sparkSession
    store = store or RoundStore(spark, job="connected_components")
    lowest = store.stable_input("lowest_neighbours", _lowest(edges))
    latest = store.latest()
    if latest is None:
        passed, outside = store.path + "/passed", store.path + "/outside"
        centres = store.stable_input("centres", _centres(lowest.where("id is not null"), passed))
        r, pairs = 0, store.save(0, _between_centres(edges, centres, outside))
        remove_path(spark, passed)
        remove_path(spark, outside)
    else:
        centres = spark.read.parquet(store.path + "/centres")
        r, pairs = latest
    if r % 2 == 1:
        # stopped after a large-star step: finish its small-star step
        r += 1
        pairs = store.save(r, _small_star(pairs))
    # odd rounds hold large-star results and even rounds small-star results;
    # each is written so the next step reads it once instead of recomputing it
    while _not_stars(pairs) > 0:
        if r >= 2 * max_rounds:
            raise RoundLimitExceeded(f"connected components did not settle in {max_rounds} rounds")
        minima = f"{store.path}/lowest={r + 1:05d}"
        pairs = store.save(r + 1, _large_star(pairs, minima))
        remove_path(spark, minima)
        pairs = store.save(r + 2, _small_star(pairs))
        r += 2
    found = centres.join(pairs.toDF("centre", "component"), "centre", "left").select("id", F.coalesce("component", "centre").alias("component"))
    vertices = lowest.select("id") if vertices is None else vertices.select("id")
    return vertices.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def component_sizes(components: DataFrame) -> DataFrame:
    """``(component, size)`` smallest first, ties by component."""
    return (components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
            .orderBy("size", "component"))


def component_count(components: DataFrame) -> DataFrame:
    return components.agg(F.count_distinct("component").alias("n_components"))


def component_ids(components: DataFrame) -> DataFrame:
    return components.select("component").distinct()


def largest_component(components: DataFrame) -> DataFrame:
    """The component with the most vertices, ties to the smallest id."""
    return (components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
            .orderBy(F.desc("size"), F.asc("component")).limit(1))
