"""The lightest spanning forest of an undirected graph, by Borůvka's rounds.

In each round every group of vertices picks its lightest link to another
group, and groups that a picked link joins become one.  Links inside a group
then go, and of several between two groups the lightest stays, so the graph at
least halves from round to round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.operators.components import connected_components
from graphlens.operators.iteration import written
from graphlens.session import run_dir


def _lightest(links: DataFrame) -> DataFrame:
    """One link for each two groups ``(p, q)``."""
    return links.select(F.least("p", "q").alias("p"), F.greatest("p", "q").alias("q"), "link").groupBy("p", "q").agg(F.min("link").alias("link"))


def lightest_forest(edges: DataFrame, weight: str) -> DataFrame:
    """``(a, b, weight)``, a < b: the links of least total weight that connect all that ``edges`` connect.

    Direction is ignored, self-loops drop out and of parallel edges the
    lightest counts.  Equal weights rank by ``a``, then ``b``, so there is
    one result.  Edges without a weight must be removed by the caller.
    """
    folder = run_dir(edges.sparkSession, "lightest_forest")
    link = F.struct(F.col(weight).alias("weight"), F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    links = written(_lightest(edges.where("src <> dst").select(F.col("src").alias("p"), F.col("dst").alias("q"), link.alias("link"))), f"{folder}/links=0")
    r, chosen = 0, links.limit(0)
    while not links.isEmpty():
        each = links.select(F.explode(F.array("p", "q")).alias("group"), "p", "q", "link")
        # both groups may pick one link
        picked = each.groupBy("group").agg(F.min_by(F.struct("p", "q", "link"), "link").alias("x")).select("x.*").distinct()
        picked = written(picked, f"{folder}/picked={r}")
        chosen = chosen.unionByName(picked)
        merged = written(connected_components(picked.select(F.col("p").alias("src"), F.col("q").alias("dst"))), f"{folder}/merged={r}")
        p, q = (merged.select(F.col("id").alias(c), F.col("component").alias(f"new_{c}")) for c in ("p", "q"))
        r += 1
        links = written(_lightest(links.join(p, "p").join(q, "q").where("new_p <> new_q")
                                  .select(F.col("new_p").alias("p"), F.col("new_q").alias("q"), "link")), f"{folder}/links={r}")
    return chosen.select("link.a", "link.b", F.col("link.weight").alias(weight))
