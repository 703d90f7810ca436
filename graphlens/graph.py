"""The property graph: a vertex DataFrame and an edge DataFrame.

Vertices carry a unique, non-NULL ``id`` (BIGINT) plus attributes; edges are
a bag of ``(src, dst, ...)`` rows, so parallel edges and self-loops are kept.
Every method returns new DataFrames or a new Graph and launches no job.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _attr_cols(df: DataFrame, keys: tuple[str, ...]) -> list[str]:
    return [c for c in df.columns if c not in keys]


def endpoints(edges: DataFrame) -> DataFrame:
    """Distinct vertex ids used by the edges, as ``(id)``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def one_row_per_id(vertices: DataFrame, key: str = "id") -> DataFrame:
    """Keep one row per id: the one whose attribute tuple is smallest, NULL lowest.

    This is a hash aggregation with map-side combining, so a repeated id costs
    no more than a distinct id, however many rows repeat it.
    """
    attrs = _attr_cols(vertices, (key,))
    if not attrs:
        return vertices.select(key).distinct()
    best = vertices.groupBy(key).agg(F.min(F.struct(*attrs)).alias("_best"))
    return best.select(key, *[F.col("_best")[a].alias(a) for a in attrs])


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame

    # construction -----------------------------------------------------
    @staticmethod
    def from_edges(edges: DataFrame) -> "Graph":
        """A graph whose vertices are exactly the edge endpoints."""
        return Graph(endpoints(edges), edges)

    @staticmethod
    def build(vertices: DataFrame, edges: DataFrame,
              defaults: dict[str, Column] | None = None) -> "Graph":
        """Assemble a graph from possibly dirty inputs.

        Repeated vertex ids are reduced to one row (see ``one_row_per_id``) and
        edge endpoints missing from the vertices are added with NULL
        attributes, or with ``defaults`` where given.
        """
        v = one_row_per_id(vertices)
        missing = endpoints(edges).join(v.select("id"), "id", "left_anti")
        defaults = defaults or {}
        fill = [
            (defaults[c] if c in defaults else F.lit(None)).cast(v.schema[c].dataType).alias(c)
            for c in _attr_cols(v, ("id",))
        ]
        return Graph(v.unionByName(missing.select("id", *fill)), edges)

    # views ------------------------------------------------------------
    def vertex_attrs(self) -> list[str]:
        return _attr_cols(self.vertices, ("id",))

    def edge_attrs(self) -> list[str]:
        return _attr_cols(self.edges, ("src", "dst"))

    def out_neighbors(self, v: int) -> DataFrame:
        """Targets of the edges leaving ``v``, one row per edge."""
        return self.edges.where(F.col("src") == F.lit(v)).select("dst")

    def in_neighbors(self, v: int) -> DataFrame:
        """Sources of the edges entering ``v``, one row per edge."""
        return self.edges.where(F.col("dst") == F.lit(v)).select("src")

    def vertex(self, v: int) -> DataFrame:
        return self.vertices.where(F.col("id") == F.lit(v))

    def filter_vertices(self, predicate: Column) -> DataFrame:
        return self.vertices.where(predicate)

    # transforms -------------------------------------------------------
    def map_vertices(self, columns: dict[str, Column]) -> "Graph":
        """Recompute vertex attributes; the ids and the edges stay."""
        if "id" in columns:
            raise ValueError("map_vertices cannot change vertex ids")
        return Graph(self.vertices.withColumns(columns), self.edges)

    def subgraph(self, edge_predicate: Column | None = None,
                 triplet_predicate: Callable[[Column, Column, Column], Column] | None = None) -> "Graph":
        """Keep the edges meeting a predicate; every vertex stays.

        ``edge_predicate`` sees only edge columns and needs no join.
        ``triplet_predicate(src, edge, dst)`` gets the endpoint attribute
        structs as well and is evaluated over the triplets.
        """
        edges = self.edges
        if edge_predicate is not None:
            edges = edges.where(edge_predicate)
        if triplet_predicate is not None:
            t = Graph(self.vertices, edges).triplets()
            edges = t.where(triplet_predicate(F.col("src"), F.col("edge"), F.col("dst"))) \
                .select(F.col("edge.*"))
        return Graph(self.vertices, edges)

    def triplets(self) -> DataFrame:
        """Each edge with both endpoints: ``(src STRUCT, edge STRUCT, dst STRUCT)``.

        Only edges whose endpoints are both vertices appear (a built graph
        has all of them).  The edge bag is joined twice to the vertex table on
        id; Spark picks broadcast or sort-merge joins from measured sizes.
        """
        v = self.vertices
        vs = v.select(F.col("id").alias("_sid"), F.struct(*v.columns).alias("src"))
        vd = v.select(F.col("id").alias("_did"), F.struct(*v.columns).alias("dst"))
        e = self.edges.select(F.col("src").alias("_s"), F.col("dst").alias("_d"),
                              F.struct(*self.edges.columns).alias("edge"))
        return (e.join(vs, e["_s"] == vs["_sid"]).join(vd, e["_d"] == vd["_did"])
                .select("src", "edge", "dst"))

    def reverse(self) -> "Graph":
        return Graph(self.vertices, reverse_edges(self.edges))

    def bidirect(self) -> "Graph":
        return Graph(self.vertices, bidirect_edges(self.edges))

    def union(self, other: "Graph") -> "Graph":
        """Bag union of both vertex sets and both edge sets."""
        return Graph(self.vertices.unionByName(other.vertices, allowMissingColumns=True),
                     self.edges.unionByName(other.edges, allowMissingColumns=True))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap source and target, keeping every other column and the column order."""
    cols = [F.col("dst").alias("src") if c == "src" else F.col("src").alias("dst") if c == "dst"
            else F.col(c) for c in edges.columns]
    return edges.select(*cols)


def bidirect_edges(edges: DataFrame) -> DataFrame:
    """Every edge in both directions: exactly twice the rows, nothing removed."""
    return edges.unionByName(reverse_edges(edges))
