"""Exact deduplication as a stateful stream over content digests.

Documents are equal when their texts are identical once white space is
deleted.  Each document arrives as a small record: the digest of its
normalised text, its id, its length and the place of its row in the stored
files.  A streaming aggregation keeps one state row for each digest, on disk
and without expiry: the record of the document that stays and the number of
copies.  Records are combined before the shuffle, so a text that makes up a
third of the corpus reaches the state as one row for each task.

A digest that was seen before is a hit.  The texts of all hits are then read
again at their recorded places and compared in full; documents that share a
digest but not a text are grouped by the text itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens.llm.documents import broadcast_if_small, located
from graphlens.operators.iteration import written
from graphlens.session import run_dir
from graphlens.streaming.io import latest_per_key, parquet_stream, run_available, write_batch

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: State on disk; without reserved log space, which costs several MB for each partition.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        out = F.replace(out, F.lit(c), F.lit(""))
    return out


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for k, v in STATE_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _best() -> Column:
    """Longest original text first, then the smallest id (null last), then the place of the row."""
    return F.min(F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id",
                          "_file", "_row"))


def digest_groups(arrivals: DataFrame, folder: str) -> DataFrame:
    """Run the stream of document records until it is quiet; one row for each digest.

    ``folder`` keeps the stream's checkpoint: calling again with the same
    folder goes on from the stored state and reads only new arrivals.
    """
    spark = arrivals.sparkSession
    state = arrivals.groupBy("digest").agg(_best().alias("best"), F.count("*").alias("group_size"))
    with _state_on_disk(spark):
        run_available(state, f"{folder}/checkpoint", lambda df, n: write_batch(df, f"{folder}/groups", n))
    return latest_per_key(spark, f"{folder}/groups", state.schema, ["digest"])


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row for each document: ``doc_id, keep_id, group_size, kept, digest`` and its place.

    Of equal texts the longest original stays, then the smallest id.  Exactly
    one row of a group is kept, also among repeated rows with one id.  An id
    may be null; such a row stays only if its group has no other id.  Only
    ``doc_id`` and ``text`` of the input are used.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "exact_dedup")
    placed = located(docs.select("doc_id", "text"))
    body = normalised(F.col("text"))
    arrivals = placed.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("length"),
                             digest(body).alias("digest"), "_file", "_row")
    records = written(arrivals, f"{folder}/arrivals")
    stream = parquet_stream(spark, f"{folder}/arrivals", max_files_per_trigger=1_000_000)
    groups = written(digest_groups(stream, folder), f"{folder}/digests")
    member = records.join(groups, "digest")

    hits = written(member.where("group_size > 1").select("digest", "_file", "_row"), f"{folder}/hits")
    read_again = placed.join(broadcast_if_small(hits), ["_file", "_row"]).select("digest", "_file", "_row", body.alias("body"))
    unequal = written(read_again.groupBy("digest").agg(F.min("body").alias("a"), F.max("body").alias("b"))
                      .where("a != b").select("digest"), f"{folder}/unequal")
    if not unequal.isEmpty():
        member = member.join(unequal, "digest", "left_anti").unionByName(
            _by_text(read_again.join(unequal, "digest", "left_semi"), records))
    return member.select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        ((F.col("_file") == F.col("best._file")) & (F.col("_row") == F.col("best._row"))).alias("kept"),
        "digest", "_file", "_row")


def _by_text(texts: DataFrame, records: DataFrame) -> DataFrame:
    """Groups of the documents whose digests met by chance, told apart by their whole texts."""
    rows = texts.join(records.drop("digest"), ["_file", "_row"])
    groups = rows.groupBy("digest", "body").agg(_best().alias("best"), F.count("*").alias("group_size"))
    return rows.join(groups, ["digest", "body"]).drop("body")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    placed = located(docs)
    spark = docs.sparkSession
    columns = [c for c in placed.columns if c not in ("_file", "_row")]
    copies = exact_copies(placed.select("doc_id", "text")).where("not kept").select("_file", "_row")
    dropped = written(copies, run_dir(spark, "exact_dedup_dropped"))
    return placed.join(broadcast_if_small(dropped), ["_file", "_row"], "left_anti").select(*columns)
