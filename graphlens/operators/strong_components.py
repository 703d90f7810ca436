"""Strongly connected components by reach from many pivots at once.

Every vertex gets a random priority.  Along and against the edges, each learns
the lowest priority among the vertices that reach it, and among those that it
reaches.  Where both are the same, that pivot and the vertex reach each other, so
they form a finished group.  Two vertices of one component always learn the
same pair, so edges between different pairs are dropped and the rest starts again
with new priorities.  Each round cuts long chains in the middle somewhere,
which keeps the number of rounds near the logarithm of their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.graph import endpoints
from graphlens.operators.iteration import RoundStore, written
from graphlens.session import run_dir


def _reached(arcs: DataFrame, seed: int, folder: str) -> DataFrame:
    """``(id, ahead, behind)``: lowest priority that reaches each vertex, and that it reaches."""
    priority = F.xxhash64(F.lit(seed), "id")  # different for different ids
    ways = arcs.select("src", "dst", F.lit(True).alias("along")).unionByName(
        arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(False).alias("along")))
    store = RoundStore(arcs.sparkSession, folder)
    r, state = 0, store.save(0, endpoints(arcs).select("id", priority.alias("ahead"), priority.alias("behind"), F.lit(True).alias("fell")))
    falling = True
    while falling:
        sent = ways.join(state.where("fell").withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.min(F.when(F.col("along"), F.col("ahead"))).alias("a"), F.min(F.when(~F.col("along"), F.col("behind"))).alias("b"))
        lower = F.coalesce(F.col("a") < F.col("ahead"), F.lit(False)) | F.coalesce(F.col("b") < F.col("behind"), F.lit(False))
        r += 1
        state = store.save(r, state.drop("fell").join(sent, "id", "left").select(
            "id", F.least("ahead", "a").alias("ahead"), F.least("behind", "b").alias("behind"), lower.alias("fell")),
            metrics={"fell": F.count_if("fell")})
        falling = store.metrics["fell"] > 0
    return state.drop("fell")


def strong_components(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """``(id, component)`` with component the lowest id of the group whose members all reach each other.

    Vertices default to the edge ends.  A vertex that shares this with no
    other is a group of its own.  Repeated edges and self-loops change nothing.
    """
    folder = run_dir(edges.sparkSession, "strong_components")
    vertices = endpoints(edges) if vertices is None else vertices.select("id")
    arcs = written(edges.select("src", "dst").where("src <> dst").distinct(), f"{folder}/arcs=0")
    r, finished = 0, None
    while not arcs.isEmpty():
        state = _reached(arcs, r, f"{folder}/reach={r}")
        done = state.where("ahead = behind").select("id", F.lit(r).alias("round"), F.col("ahead").alias("pivot"))
        finished = done if finished is None else finished.unionByName(done)
        left = state.where("ahead <> behind")
        ends = [left.select(F.col("id").alias(end), F.struct("ahead", "behind").alias(f"{end}_pair")) for end in ("src", "dst")]
        r += 1
        arcs = written(arcs.join(ends[0], "src").join(ends[1], "dst").where("src_pair = dst_pair").select("src", "dst"), f"{folder}/arcs={r}")
    if finished is None:
        return vertices.select("id", F.col("id").alias("component"))
    lowest = written(finished.groupBy("round", "pivot").agg(F.min("id").alias("component")), f"{folder}/lowest")
    return (vertices.join(finished.join(lowest, ["round", "pivot"]).select("id", "component"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
