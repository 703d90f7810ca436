"""Packing tokenised documents into sequences of one length.

The lengths of all pieces form a histogram of bounded size.  Patterns of two
or three lengths that fill a sequence exactly are enumerated, their repeat
counts are fitted to the histogram by non-negative least squares and rounded,
and what is left over is packed by best fit, one length at a time.  The
result is a plan: so many sequences of each pattern.  Its size depends on the
length of a sequence, not on the corpus, so it is sent to every task, where
each piece takes the place that belongs to its number among the pieces of
its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphlens.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_ranks
from graphlens.llm.documents import broadcast_if_small
from graphlens.operators.iteration import written
from graphlens.session import run_dir

#: A pattern: runs of (length, repeats) in a sequence, and in how many sequences it is used.
Pattern = tuple[tuple[tuple[int, int], ...], int]

PIECES = "doc_id long, piece int, start long, length long, ids array<int>, task int, nth long"

#: Token ids that wait in a task's memory before it hands them over.
TOKENS_HELD = 1_000_000


def _tokenizer(rank_lines: list[bytes], pattern: str) -> Callable[[str], np.ndarray]:
    fast = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=read_ranks(rank_lines), special_tokens={})

    def token_ids(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # its pattern search gives up on very long white space
            return ByteBpe(rank_lines, pattern).encode([text])[0]
    return token_ids


def _pieces(docs: DataFrame, rank_lines: list[bytes], pattern: str, end_id: int, size: int) -> DataFrame:
    """A row for each piece, with its number among the task's pieces of one length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_ids = _tokenizer(rank_lines, pattern)
        task, seen, end = TaskContext.get().partitionId(), [0] * (size + 1), np.array([end_id], np.int32)

        def table(rows: list[tuple], ids: list[np.ndarray]) -> pa.RecordBatch:
            doc_id, piece, start, length, nth = zip(*rows)
            ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_id, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array([task] * len(rows), pa.int32()), pa.array(nth, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids", "task", "nth"])
        for batch in batches:
            rows, ids, waiting = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = token_ids(text.as_py() or "")
                n = len(found) + 1
                ids += [found.view(np.int32), end]  # ids are far below 2**31
                waiting += n
                cut = n % size or size
                for k, start in enumerate((0, *range(cut, n, size))):
                    length = size if k else cut
                    rows.append((doc_id, k, start, length, seen[length]))
                    seen[length] += 1
                if waiting >= TOKENS_HELD:
                    yield table(rows, ids)
                    rows, ids, waiting = [], [], 0
            if rows:
                yield table(rows, ids)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def exact_patterns(histogram: np.ndarray, size: int) -> np.ndarray:
    """All rows of three ascending lengths that occur and fill a sequence; 0 stands for none."""
    a, b = np.meshgrid(np.arange(size), np.arange(size), indexing="ij")
    a, b = a[a <= b], b[a <= b]
    c = size - a - b
    there = np.concatenate([[True], histogram[1:] > 0])
    return np.stack([a, b, c], 1)[(c >= b) & (b > 0) & there[a] & there[b] & there[np.maximum(c, 0)]]


def fitted_counts(histogram: np.ndarray, patterns: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Repeat counts by non-negative least squares, with multiplicative steps."""
    wanted = histogram.astype(float)
    wanted[0] = 0
    x = np.ones(len(patterns))
    target = wanted[patterns].sum(1)
    for _ in range(rounds):
        used = np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), len(histogram))
        used[0] = 0
        x *= target / np.maximum(used[patterns].sum(1), 1e-12)
    return x


def plan_sequences(histogram: np.ndarray, size: int) -> list[Pattern]:
    """Patterns that together use each length as often as it occurs."""
    left = histogram.astype(np.int64).tolist()
    plan: list[Pattern] = []
    patterns = exact_patterns(histogram, size)
    if len(patterns):
        counts = np.rint(fitted_counts(histogram, patterns)).astype(np.int64)
        for i in np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]:
            lengths, repeats = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
            runs = tuple(zip(lengths.tolist(), repeats.tolist()))
            n = min(int(counts[i]), *(left[length] // k for length, k in runs))
            if n:
                plan.append((runs, n))
                for length, k in runs:
                    left[length] -= n * k
    return plan + _best_fit(left, size)


def _best_fit(left: list[int], size: int) -> list[Pattern]:
    """Longest first, each into the sequences with the least room that is enough."""
    with_room: dict[int, list[Pattern]] = defaultdict(list)
    for length in range(size, 0, -1):
        while n := left[length]:
            room = next((r for r in range(length, size) if with_room[r]), size)
            runs, many = with_room[room].pop() if with_room[room] else ((), n)
            each = min(room // length, n)
            used = min(many, n // each)
            if many > used and runs:
                with_room[room].append((runs, many - used))
            with_room[room - each * length].append(((*runs, (length, each)), used))
            left[length] -= used * each
    return [p for held in with_room.values() for p in held]


def _places(plan: list[Pattern]) -> pd.DataFrame:
    """For each length, runs of piece numbers and the sequence and offset of the first."""
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for runs, many in plan:
        offset = 0
        for length, repeats in runs:
            for _ in range(repeats):
                rows.append((length, taken[length], sequence, offset))
                taken[length] += many
                offset += length
        sequence += many
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def packed(docs: DataFrame, rank_lines: list[bytes], pattern: str = SPLIT_PATTERN, end_id: int = 2, size: int = 1024) -> DataFrame:
    """One row for each piece: its token ids, its place in its document and its place in a sequence.

    A training sequence is the ``ids`` of the pieces with one ``sequence_id``, in the order of ``offset``.

    ``rank_lines`` and ``pattern`` describe a byte-level BPE tokenizer.  Each
    document is followed by ``end_id``; a null or empty text is that one token.
    Documents longer than ``size`` are cut so that only the first piece is shorter.
    Repeated rows and null ids are packed like any other row.  Only
    ``doc_id`` and ``text`` of the input are used.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "sequence_packing")
    pieces = written(_pieces(docs, rank_lines, pattern, end_id, size), f"{folder}/pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = written(by_task.select("task", "length", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier")),
                     f"{folder}/counts")
    histogram = np.zeros(size + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row for each length
        histogram[row.length] = row.n
    places = _places(plan_sequences(histogram, size))
    key = ((places["length"].to_numpy() << 48) | places["first"].to_numpy()).astype(np.int64)
    first, sequence, offset = (places[c].to_numpy(np.int64) for c in ("first", "sequence", "offset"))

    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        number = numbers.to_numpy(np.int64)
        at = np.searchsorted(key, (lengths.to_numpy(np.int64) << 48) | number, side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + number - first[at], "offset": offset[at]})

    numbered = pieces.join(broadcast_if_small(counts.drop("n")), ["task", "length"])
    placed = F.pandas_udf(place, "sequence_id long, offset long")("length", F.col("nth") + F.col("earlier"))
    return numbered.withColumn("placed", placed).select("doc_id", "piece", "start", "length", "ids", "placed.*")
