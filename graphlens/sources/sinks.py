"""Writers: viewer node and edge tables, text reports and keyed upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens.operators.ordering import number_rows
from graphlens.operators.iteration import written
from graphlens.session import list_dirs, path_exists, run_dir


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write a new table and return it read back from storage; an existing one is never replaced."""
    df.write.format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def viewer_nodes(vertices: DataFrame, kind_styles: DataFrame | None = None,
                 label: str = "name", kind: str | None = "kind") -> DataFrame:
    """Node table ``(id, label, ui_class, fill_color, size_px)`` for a graph viewer.

    ``kind_styles`` is a small table ``(kind, fill_color, size_px)`` with one
    row per vertex kind; it is broadcast, its size being the number of kinds.
    """
    lab = F.col(label).alias("label") if label in vertices.columns else F.lit(None).cast("string").alias("label")
    cls = F.col(kind).alias("ui_class") if kind and kind in vertices.columns else F.lit(None).cast("string").alias("ui_class")
    nodes = vertices.select("id", lab, cls)
    if kind_styles is None:
        return nodes.select("*", F.lit(None).cast("string").alias("fill_color"),
                            F.lit(None).cast("long").alias("size_px"))
    styles = kind_styles.select(F.col("kind").alias("ui_class"), "fill_color",
                                F.col("size_px").cast("long"))
    return nodes.join(F.broadcast(styles), "ui_class", "left").select(
        "id", "label", "ui_class", "fill_color", "size_px")


def viewer_edges(edges: DataFrame, order: list[Column] | None = None, path: str | None = None) -> DataFrame:
    """Edge table ``(edge_id, source, target, directed)``.

    ``edge_id`` is ``src-dst-n`` where n numbers the edges sharing one
    ``(src, dst)`` from 1 in the given order (ties among identical rows in
    any order), so parallel edges stay apart and ids cannot collide the way
    two glued numbers could.  Rows are numbered globally in ``(src, dst,
    order)`` order, which puts each route in one contiguous block, and n is
    the distance from the block's first row.  No route is ever gathered into
    one task, however many of the rows it holds.
    """
    order = list(order or [])
    key = [F.col("src"), F.col("dst")] + order + [F.col(c) for c in edges.columns]
    numbered = number_rows(edges, key, name="_g", path=path)
    # a written side lets adaptive execution split the join at a route with very many edges
    first = written(numbered.groupBy("src", "dst").agg(F.min("_g").alias("_first")), run_dir(edges.sparkSession, "route_starts"))
    n = F.col("_g") - F.col("_first") + 1
    return numbered.join(first, ["src", "dst"]).select(
        F.concat_ws("-", F.col("src").cast("string"), F.col("dst").cast("string"), n.cast("string")).alias("edge_id"),
        F.col("src").alias("source"), F.col("dst").alias("target"), F.lit(True).alias("directed"))


def indexed_edges(edges: DataFrame, order: list[Column] | None = None, path: str | None = None) -> DataFrame:
    """``(edge_id, src, dst, ...)`` numbered 0 to n-1 in ``(src, dst, ...)`` order."""
    order = order or [F.col(c) for c in edges.columns]
    return number_rows(edges, order, name="edge_id", path=path)


def write_report(lines: DataFrame, path: str) -> None:
    """Write one text line per row of a one-column frame to a new folder."""
    lines.write.text(path)


# ---------------------------------------------------------------- upserts
_VERSION = "version="


def current_version(spark: SparkSession, path: str) -> int | None:
    done = [int(n[len(_VERSION):]) for n in list_dirs(spark, path)
            if n.startswith(_VERSION) and path_exists(spark, f"{path}/{n}/_SUCCESS")]
    return max(done) if done else None


def read_versioned(spark: SparkSession, path: str, schema) -> DataFrame:
    v = current_version(spark, path)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{path}/{_VERSION}{v:06d}")


def upsert(source: DataFrame, path: str, key: str = "id") -> DataFrame:
    """Merge ``source`` into the keyed table at ``path`` and return the new table.

    Source rows replace target rows with the same key and are inserted when
    the key is new; other target rows stay.  Each merge writes a complete
    new version folder and only a finished write (``_SUCCESS``) becomes
    current, so a stopped merge leaves the previous version in force and a
    rerun with the same source changes nothing.
    """
    spark = source.sparkSession
    target = read_versioned(spark, path, source.schema)
    kept = target.join(source.select(key), key, "left_anti")
    merged = kept.unionByName(source.select(*target.columns) if target.columns else source)
    v = (current_version(spark, path) or 0) + 1
    out = f"{path}/{_VERSION}{v:06d}"
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
