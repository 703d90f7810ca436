"""Betweenness from given sources (Brandes, 2001), all sources at the same time.

Going out, each step finds the vertices one link further and how many shortest
paths lead to them.  On the way back, every vertex hands the paths that end at
or run through it to the vertices before it, in proportion to their path counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.operators.iteration import written
from graphlens.session import run_dir


def betweenness(edges: DataFrame, vertices: DataFrame, sources: list[int]) -> DataFrame:
    """``(id, load)``: over all sources and targets, the share of shortest paths on which each vertex lies between the ends.

    Paths follow the edges' direction and count links.  Parallel edges are one
    link, self-loops none.  A source that is no vertex adds nothing.
    """
    folder = run_dir(edges.sparkSession, "betweenness")
    links = written(edges.select("src", "dst").where("src <> dst").distinct(), f"{folder}/links")
    start = vertices.where(F.col("id").isin(sources)).select(F.col("id").alias("source"), "id", F.lit(1.0).alias("paths"))
    levels = [written(start, f"{folder}/level=0")]
    while not levels[-1].isEmpty():
        seen = reduce(DataFrame.unionByName, levels).select("source", "id")
        ahead = levels[-1].withColumnRenamed("id", "src").join(links, "src").groupBy("source", F.col("dst").alias("id")).agg(F.sum("paths").alias("paths"))
        levels.append(written(ahead.join(seen, ["source", "id"], "left_anti"), f"{folder}/level={len(levels)}"))
    loads = levels[-1].select("source", "id", "paths", F.lit(0.0).alias("load"))
    through = []
    for i in range(len(levels) - 2, 0, -1):
        # what each vertex one link further hands back for every path that leads to it
        back = loads.select("source", F.col("id").alias("dst"), ((1 + F.col("load")) / F.col("paths")).alias("each"))
        given = back.join(links, "dst").groupBy("source", F.col("src").alias("id")).agg(F.sum("each").alias("each"))
        loads = written(levels[i].join(given, ["source", "id"], "left").select(
            "source", "id", "paths", F.coalesce(F.col("each") * F.col("paths"), F.lit(0.0)).alias("load")), f"{folder}/load={i}")
        through.append(loads)
    if not through:
        return vertices.select("id", F.lit(0.0).alias("load"))
    total = reduce(DataFrame.unionByName, through).groupBy("id").agg(F.sum("load").alias("load"))
    return vertices.select("id").join(total, "id", "left").select("id", F.coalesce("load", F.lit(0.0)).alias("load"))
