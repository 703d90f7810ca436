"""A maximal independent set by hashed priorities (Luby, 1986).

In each round every vertex whose priority is lower than those of all its
neighbours joins the set and its neighbours drop out.  New priorities in every
round keep the expected number of rounds near the logarithm of the graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.graph import bidirect_edges, endpoints
from graphlens.operators.iteration import written
from graphlens.session import run_dir


def independent_set(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """``(id)`` of vertices no two of which share an edge, so many that no other vertex fits in.

    Direction, repeats and self-loops are ignored.  The result depends on the graph alone.
    """
    folder = run_dir(edges.sparkSession, "independent_set")
    vertices = endpoints(edges) if vertices is None else vertices.select("id")
    arcs = written(bidirect_edges(edges.select("src", "dst")).where("src <> dst").distinct(), f"{folder}/arcs=0")
    r, out = 0, arcs.select(F.col("src").alias("id")).limit(0)
    while not arcs.isEmpty():
        members = (arcs.groupBy("src").agg(F.min(F.xxhash64(F.lit(r), "dst")).alias("lowest"))
                   .where(F.xxhash64(F.lit(r), "src") < F.col("lowest")).select("src"))
        members = written(members, f"{folder}/members={r}")
        dropped = written(arcs.join(members, "src", "left_semi").select(F.col("dst").alias("id")).distinct(), f"{folder}/dropped={r}")
        out = out.unionByName(dropped)
        # a member's neighbours have all dropped out, so no edge of a member stays either
        r += 1
        arcs = written(arcs.join(dropped.withColumnRenamed("id", "src"), "src", "left_anti")
                       .join(dropped.withColumnRenamed("id", "dst"), "dst", "left_anti").select("src", "dst"), f"{folder}/arcs={r}")
    return vertices.join(out, "id", "left_anti")
