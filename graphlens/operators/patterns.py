"""Finding every spot of a graph that fits a pattern of vertex kinds and links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.graph import Graph
from graphlens.operators.iteration import written
from graphlens.session import run_dir


def find_pattern(graph: Graph, kinds: dict[str, str | None], links: list[tuple[str, str]]) -> DataFrame:
    """One row for each way to give every name a vertex of its kind so that all ``links`` are there.

    ``kinds`` names the vertices of the pattern, each with a value of the
    column ``kind`` or None for any.  ``links`` run from source to target and
    must hold the pattern together.  Different names stand for different
    vertices, and repeated edges give no further rows.  The order of links
    doesn't matter: those that close a circle are checked as soon as both ends are known, as a
    semi-join, which never adds rows.
    """
    if not links:
        if len(kinds) != 1:
            raise ValueError("the links of a pattern must connect all its vertices")
        (name, kind), = kinds.items()
        return graph.vertices.where(F.lit(True) if kind is None else F.col("kind") == kind).select(F.col("id").alias(name))
    ends = [graph.vertices.select(F.col("id").alias(c), F.col("kind").alias(f"{c}_kind")) for c in ("src", "dst")]
    typed = graph.edges.select("src", "dst").where("src <> dst").distinct().join(ends[0], "src").join(ends[1], "dst")
    typed = written(typed, f"{run_dir(graph.edges.sparkSession, 'find_pattern')}/links")

    def fitting(src: str, dst: str) -> DataFrame:
        found = typed
        for end, name in (("src", src), ("dst", dst)):
            if kinds[name] is not None:
                found = found.where(F.col(f"{end}_kind") == kinds[name])
        return found.select(F.col("src").alias(src), F.col("dst").alias(dst))
    left = sorted(set(links))
    if any(src == dst for src, dst in left):
        raise ValueError("a link of a pattern joins two different names")
    first = left.pop(0)
    found, known = fitting(*first), set(first)
    while left:
        touching = [x for x in left if known & set(x)]
        if not touching:
            break
        link = max(touching, key=lambda x: len(known & set(x)))
        left.remove(link)
        new = set(link) - known
        if not new:
            found = found.join(fitting(*link), list(link), "left_semi")
            continue
        found = found.join(fitting(*link), list(set(link) & known))
        for name in known:
            found = found.where(F.col(name) != F.col(*new))
        known |= new
    if left or known != set(kinds):
        raise ValueError("the links of a pattern must connect all its vertices")
    return found.select(*kinds)
