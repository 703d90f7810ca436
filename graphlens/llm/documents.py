"""Helpers that the corpus operators share: words, row places, checked broadcasts."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphlens.operators.iteration import written
from graphlens.session import run_dir

#: Largest table, in bytes as rows in memory, that is copied to every executor for a join.
BROADCAST_BYTES = 64_000_000

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: runs of anything but space, tab and line ends."""
    return (text or "").encode().split()


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mix, so that sums and neighbours of hashes stay spread out."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return (x ^ (x >> np.uint64(29))) * _SPREAD


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` neighbouring words; empty when there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n]
    for k in range(1, size):
        out = scramble(out) + hashes[k:n + k]
    return scramble(out)


def located(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_file`` and ``_row``, the place of each row in stored files.

    The pair tells repeated rows apart and lets a later step find a row's
    text again.  Rows that do not come straight from files are written once.
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    try:
        return docs.select("*", *place)
    except AnalysisException:
        path = run_dir(docs.sparkSession, "located_documents")
        docs.write.parquet(path)
        return docs.sparkSession.read.parquet(path).select("*", *place)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_place``, a number of its own for each row, also for repeated ones.

    It counts files and rows within them, and stays the same however often the result is read.
    """
    rows = located(docs)
    files = rows.select("_file").distinct().coalesce(1).select("_file", F.monotonically_increasing_id().alias("_nth"))
    files = written(files, run_dir(docs.sparkSession, "document_files"))
    place = F.shiftleft("_nth", 40) + F.col("_row")
    return rows.join(broadcast_if_small(files), "_file").select(*docs.columns, place.alias("_place"))


def _row_bytes(df: DataFrame) -> Column:
    """About how much memory a row takes: 16 bytes, and 8 for each value or what it holds beyond that."""
    size = F.lit(16 + 8 * len(df.columns)).cast("long")
    for name, kind in df.dtypes:
        if kind in ("string", "binary"):
            size += F.coalesce(F.octet_length(name), F.lit(0))
        elif kind.startswith("array"):
            size += 32 * F.greatest(F.size(name), F.lit(0))
    return size


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table of plain values, or arrays of them, for broadcast when its measured size allows it.

    A larger table is returned as it is and joined by a shuffle.
    """
    held = df.agg(F.sum(_row_bytes(df)).alias("bytes")).first()
    return F.broadcast(df) if (held.bytes or 0) <= max_bytes else df
