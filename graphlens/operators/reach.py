"""How many vertices each vertex reaches within a few steps, by sketches that travel along the edges.

A vertex starts with a distinct-count sketch of itself.  In each round it
merges in the sketches of its neighbours, so that after k rounds it counts all
vertices at most k steps away (Palmer et al., "ANF", 2002).  A sketch takes at
most ``2 ** precision`` bytes, however many vertices it has seen, and merging
combines before the shuffle, so a vertex with very many neighbours costs no
task more than others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.graph import endpoints
from graphlens.operators.iteration import RoundStore
from graphlens.operators.triangles import simple_pairs

#: Sketches of 2 ** 12 registers have a standard error of about 1.6 per cent.
PRECISION = 12
#: Sketches that a task merges in memory (some 100 MB) before it sorts its rows instead; sorting copies a sketch for each edge.
SKETCHES_IN_MEMORY = 16_384
_MERGED_IN_MEMORY = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"


def reach(edges: DataFrame, max_steps: int, precision: int = PRECISION, store: RoundStore | None = None) -> DataFrame:
    """``(id, steps, estimate)`` for each vertex and each number of steps from 1 to ``max_steps``.

    ``estimate`` is about how many distinct vertices, ``id`` included, are at
    most ``steps`` edges away.  It never falls as ``steps`` rises.  Direction,
    repeated edges and self-loops do not matter.
    """
    if max_steps < 1:
        raise ValueError("max_steps must be at least 1")
    store = store or RoundStore(edges.sparkSession, job="reach")
    pairs = simple_pairs(edges).toDF("a", "b")
    arcs = store.save_table("arcs", pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))))

    done = store.latest()
    if done is None:
        alone = endpoints(edges).where("id is not null").groupBy("id").agg(F.hll_sketch_agg("id", precision).alias("sketch"))
        done = 0, store.save(0, alone.select("id", "sketch", F.lit(1.0).alias("estimate")), keep=None)
    r, state = done
    conf = edges.sparkSession.conf
    before = conf.get(_MERGED_IN_MEMORY)
    conf.set(_MERGED_IN_MEMORY, str(SKETCHES_IN_MEMORY))
    try:
        while r < max_steps:
            r += 1
            heard = arcs.join(state.select(F.col("id").alias("b"), "sketch"), "b").select(F.col("a").alias("id"), "sketch", F.lit(1.0).alias("estimate"))
            merged = state.unionByName(heard).groupBy("id").agg(F.hll_union_agg("sketch").alias("sketch"), F.max("estimate").alias("before"))
            estimate = F.greatest("before", F.hll_sketch_estimate("sketch").cast("double")).alias("estimate")
            state = store.save(r, merged.select("id", "sketch", estimate), keep=None)
    finally:
        conf.set(_MERGED_IN_MEMORY, before)
    rounds = [store.load(k).select("id", F.lit(k).cast("long").alias("steps"), "estimate") for k in range(1, max_steps + 1)]
    return reduce(DataFrame.unionByName, rounds)
