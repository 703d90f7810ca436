"""Mixing sources to target weights by fitting document lengths to a budget.

Each source gets a target number of words.  Whole rounds through the source
come first.  What is left of the target is a budget that some of its documents
must fill: the source's documents are counted by exact length, every length
gives its share, and a bounded-knapsack table finds lengths for the few words
that remain.  Documents of one length are then picked in a seeded random order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphlens.llm.documents import located
from graphlens.operators.iteration import written
from graphlens.session import run_dir

#: Widest budget, in words, that a knapsack table covers.
TABLE_WIDTH = 1 << 18
#: About how many documents of one source and length are put in order together.
PART_ROWS = 1000


def n_words(text: str | Column) -> Column:
    """Runs of anything but space, tab and line ends; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row for each source.

    Sources in code-point order, null last, take the ``weights`` in turn.  They
    split ``share`` times all words by weight, but none gets more than
    ``most`` times its own; what is over goes to the others by weight.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    # Sources meet their limits in the order of limit over weight.  With those before a source at their limits,
    # the others get ``level`` for each unit of weight; the right level is the highest of these.
    meets = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("limit").over(meets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("weight").over(meets.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    level = (share * F.sum("source_size").over(everything) - full) / others
    return (limited.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of each length to take so that their sum comes as near below ``budget`` as it can."""
    reached = np.zeros(budget + 1, bool)
    reached[0] = True
    last = np.full(budget + 1, -1)  # length that reached a sum first
    for i in np.flatnonzero((lengths <= budget) & (counts > 0)):
        n = int(lengths[i])
        rows = -(-len(reached) // n)
        grid = np.pad(reached, (0, rows * n - len(reached))).reshape(rows, n)  # sums n apart stand below each other
        above = np.maximum.accumulate(np.where(grid, np.arange(rows)[:, None], -len(reached) - counts[i]), axis=0)
        new = (~grid & (np.arange(rows)[:, None] - above <= counts[i])).ravel()[:len(reached)]
        last[new] = i
        reached |= new
        if reached[budget]:
            break
    taken, at = np.zeros(len(lengths), np.int64), int(np.flatnonzero(reached)[-1])
    while at:
        taken[last[at]] += 1
        at -= int(lengths[last[at]])
    return taken


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take, all different, to have about ``budget`` words.

    ``lengths`` are distinct and ascending.  Every length gives about the same share of its documents.
    """
    words = lengths * counts
    share = budget / max(int(words.sum()), 1)
    if share >= 1:
        return counts.copy()
    taken, left, due, i = np.zeros_like(counts), budget, 0.0, len(lengths)
    # from the longest down, each length makes up for what those before it gave too much or too little
    while i and lengths[i - 1] and left > min(TABLE_WIDTH, budget // 16):
        i -= 1
        due += share * words[i]
        taken[i] = min(max(round((due - (budget - left)) / lengths[i]), 0), counts[i])
        left -= int(taken[i] * lengths[i])
    if left > 0 and words[:i].sum():
        taken[:i] = np.floor(counts[:i] * min(left / words[:i].sum(), 1) * (1 - 1e-12))
        left -= int(lengths[:i] @ taken[:i])
    if 0 < left <= TABLE_WIDTH:
        taken += (more := knapsack(lengths, np.where(lengths > 0, counts - taken, 0), left))
        left -= int(lengths @ more)
    one_more = np.flatnonzero((counts > taken) & (lengths > 0))[:1]  # a little too much may be nearer
    taken[one_more[lengths[one_more] < 2 * left]] += 1
    return taken


def mixed(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """For each document, how often the mix takes it.

    Returns ``doc_id, source, size, source_size, target, copies`` and the
    row's place ``_file, _row``; ``size`` counts words.  ``source_targets``
    says how ``weights``, ``share`` and ``most`` set the targets.  The copies
    of a source's documents add up to its target, or as near as lengths allow.
    The same table and seed give the same copies.  Null and empty texts have
    no words, and a null source is a source of its own.  Rows that are alike in id and
    text are told apart, so one may be taken once more than the other.
    """
    folder = run_dir(docs.sparkSession, "source_mix")
    # texts are read once; everything after works on a few numbers for each document
    sized = written(located(docs.select("doc_id", "source", "text")).select(
        "doc_id", "source", n_words("text").alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"), "_file", "_row"),
        f"{folder}/sizes")
    lengths = written(sized.groupBy("source", "size").agg(F.count("*").alias("n")), f"{folder}/lengths")
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        target, total = float(rows["target"].iloc[0]), int(rows["source_size"].iloc[0])
        rounds = int(target // total) if total else 0
        extra = fill_budget(rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64), round(target - rounds * total))
        return rows.assign(rounds=rounds, extra=extra)
    planned = _join(lengths, source_targets(totals, weights, share, most), "source").groupBy("source").applyInPandas(
        fit, "source string, size long, n long, source_size long, target double, rounds int, extra long")
    placed = _join(sized, written(planned, f"{folder}/plan"), "source", "size").withColumn(
        "part", F.pmod("draw", F.ceil(F.col("n") / PART_ROWS)))

    # the first ``extra`` documents of a length, part by part, are taken once more
    part = ["source", "size", "part"]
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*part).agg(F.count("*").alias("rows")).select(*part, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    number = F.col("before") + F.row_number().over(Window.partitionBy(*part).orderBy("draw", "doc_id"))
    return _join(placed, written(parts, f"{folder}/parts"), *part).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("rounds") + (number <= F.col("extra")).cast("int")).alias("copies"), "_file", "_row")


def _join(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
    """Inner join on columns of which null equals null."""
    renamed = right.withColumnsRenamed({c: f"_{c}" for c in on})
    return left.join(renamed, [left[c].eqNullSafe(renamed[f"_{c}"]) for c in on]).drop(*(f"_{c}" for c in on))


def mixed_documents(docs: DataFrame, **settings: object) -> DataFrame:
    """The rows of the mix itself: each document as often as ``mixed`` takes it, with all its columns."""
    placed = located(docs)
    copies = mixed(placed.drop("_file", "_row"), **settings).where("copies > 0").select("_file", "_row", "copies")
    return (placed.join(copies, ["_file", "_row"]).withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(*docs.columns))
