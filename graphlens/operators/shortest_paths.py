"""Single-source shortest paths with the path itself, along edge direction.

A vertex's best answer is the pair ``(distance, path)`` compared
lexicographically: least distance first, then the smallest id sequence.
Each round joins only the vertices that improved in the round before (the
frontier) to their outgoing edges, extends their paths by one edge (never
to a vertex already on the path), keeps the best candidate per target and
adopts it where it beats the current answer.  With non-negative weights
this settles after at most as many rounds as the longest best path has
edges.

The edges are partitioned on ``src`` once and kept; each round shuffles the
frontier and the candidates only.  Rounds are written to storage, so a
stopped job resumes from the last completed round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphlens.graph import endpoints
from graphlens.operators.iteration import RoundLimitExceeded, RoundStore, partitioned_arcs

INFINITY = float("inf")


def _better(d_new: Column, p_new: Column, d_old: Column, p_old: Column) -> Column:
    return (d_new < d_old) | ((d_new == d_old) & (p_new < p_old))


def _step(arcs: DataFrame, state: DataFrame) -> DataFrame:
    frontier = state.where("active").select(F.col("id").alias("src"), F.col("distance").alias("d"),
                                            F.col("path").alias("p"))
    cand = (arcs.join(frontier)
            .where(~F.array_contains("p", F.col("dst")))
            .select(F.col("dst").alias("id"),
                    F.struct((F.col("d") + F.col("weight")).alias("distance"),
                             F.array_append("p", F.col("dst")).alias("path")).alias("c")))
    best = cand.groupBy("id").agg(F.min("c").alias("c"))
    joined = state.join(best, "id", "left")
    improved = F.col("c").isNotNull() & _better(F.col("c.distance"), F.col("c.path"),
                                                F.col("distance"), F.col("path"))
    return joined.select(
        "id",
        F.when(improved, F.col("c.distance")).otherwise(F.col("distance")).alias("distance"),
        F.when(improved, F.col("c.path")).otherwise(F.col("path")).alias("path"),
        F.coalesce(improved, F.lit(False)).alias("active"),
    )


def shortest_paths(edges: DataFrame, source: int, vertices: DataFrame | None = None,
                   weight: str | None = None, store: RoundStore | None = None,
                   max_rounds: int = 100_000) -> DataFrame:
    """``(id, distance DOUBLE, path ARRAY<BIGINT>)`` from ``source`` to every vertex.

    ``weight`` names the edge weight column (every edge weighs 1 without
    one); edges with a NULL or negative weight must be removed by the
    caller.  Unreachable vertices get +Infinity and an empty path; an absent
    source leaves every vertex unreachable.
    """
    spark = edges.sparkSession
    store = store or RoundStore(spark, job="shortest_paths")
    vertices = endpoints(edges) if vertices is None else vertices.select("id")
    w = (F.col(weight) if weight else F.lit(1)).cast("double").alias("weight")
    arcs = partitioned_arcs(store.stable_input("arcs", edges.select("src", "dst", w)))
    active = {"active": F.count_if("active")}
    latest = store.latest()
    if latest is None:
        r = 0
        is_src = F.col("id") == F.lit(source)
        init = vertices.select(
            "id",
            F.when(is_src, F.lit(0.0)).otherwise(F.lit(INFINITY)).alias("distance"),
            F.when(is_src, F.array(F.col("id"))).otherwise(F.array().cast("array<bigint>")).alias("path"),
            is_src.alias("active"))
        state = store.save(0, init, metrics=active)
        n_active = store.metrics["active"]
    else:
        r, state = latest
        n_active = state.agg(active["active"]).first()[0]
    while n_active > 0:
        if r >= max_rounds:
            raise RoundLimitExceeded(f"shortest paths did not settle in {max_rounds} rounds")
        r += 1
        state = store.save(r, _step(arcs, state), metrics=active)
        n_active = store.metrics["active"]
    arcs.unpersist()
    return state.select("id", "distance", "path")


def bad_weight_edges(edges: DataFrame, weight: str) -> DataFrame:
    """Edges that cannot take part in a shortest-path search: NULL or negative weight."""
    return edges.where(F.col(weight).isNull() | (F.col(weight) < 0))
