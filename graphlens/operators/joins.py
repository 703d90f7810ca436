"""Joining side tables onto the vertices of a graph.

All joins are equi-joins on the vertex id.  The side table is first reduced
to one row per id, so a join never multiplies vertices, and it is packed
into one struct so that a matched row whose fields are all NULL is still
told apart from a miss.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphlens.graph import one_row_per_id


def _packed(table: DataFrame, name: str) -> DataFrame:
    t = one_row_per_id(table)
    fields = [c for c in t.columns if c != "id"]
    return t.select("id", F.struct(*fields).alias(name))


def attach(vertices: DataFrame, table: DataFrame, name: str = "info") -> DataFrame:
    """Every vertex with its optional side record as struct ``name`` (NULL when none)."""
    return vertices.join(_packed(table, name), "id", "left")


def attach_default(vertices: DataFrame, table: DataFrame, default: dict[str, object],
                   name: str = "info") -> DataFrame:
    """As ``attach``, with ``default`` as the record for vertices without one."""
    joined = attach(vertices, table, name)
    info_type = joined.schema[name].dataType
    fallback = F.struct(*[F.lit(default.get(f.name)).cast(f.dataType).alias(f.name) for f in info_type.fields])
    return joined.withColumn(name, F.coalesce(F.col(name), fallback))


def attach_flat(vertices: DataFrame, table: DataFrame, missing: object = "") -> DataFrame:
    """Vertex columns plus the side columns, ``missing`` for unmatched vertices.

    NULL fields of a matched record stay NULL.
    """
    joined = attach(vertices, table, "_info")
    fields = joined.schema["_info"].dataType.fieldNames()
    return joined.select(*[c for c in vertices.columns],
                         *[F.when(F.col("_info").isNotNull(), F.col("_info")[f]).otherwise(F.lit(missing))
                           .alias(f) for f in fields])


def join_vertices(vertices: DataFrame, table: DataFrame,
                  update: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """Update matched vertices with ``update(info)``; unmatched ones keep their values.

    ``update`` maps the matched side record to new values for existing
    vertex columns, so the vertex schema is unchanged.
    """
    joined = attach(vertices, table, "_info")
    info = F.col("_info")
    new = update(info)
    cols = [F.when(info.isNotNull(), new[c]).otherwise(F.col(c)).cast(vertices.schema[c].dataType).alias(c)
            if c in new else F.col(c) for c in vertices.columns]
    return joined.select(*cols)


def vertex_inner_join(vertices: DataFrame, table: DataFrame,
                      combine: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """Only ids present on both sides: ``(id, **combine(info))``."""
    joined = vertices.join(_packed(table, "_info"), "id", "inner")
    return joined.select("id", *[c.alias(k) for k, c in combine(F.col("_info")).items()])


def vertex_left_join(vertices: DataFrame, table: DataFrame,
                     combine: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """Every vertex: ``(id, **combine(info))`` where info may be NULL."""
    joined = attach(vertices, table, "_info")
    return joined.select("id", *[c.alias(k) for k, c in combine(F.col("_info")).items()])


def join_vertex_metrics(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pair two per-vertex results on id; ids missing from either side drop out."""
    return a.join(b, "id", "inner")
