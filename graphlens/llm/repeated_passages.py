"""Removing passages that repeat within and across documents.

Words are compared in lower case, whatever white space is between them.  Each
run of ``LEAST_WORDS`` words that stands anywhere earlier, in the order of
document ids and offsets, is removed, wherever it begins or ends; so of a
longer passage every word goes.  A whole line that an earlier line equals is
removed from ``LEAST_LINE_WORDS`` words on.  Offsets count code points of the
original text.

Runs are known by digests.  Neighbouring runs mostly share their smallest
hash of a few words, which depends on nothing but the words of the run.  They
travel together under that hash, so that there are far fewer rows than words,
and equal runs always meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphlens.llm.documents import broadcast_if_small, located, scramble, word_hashes
from graphlens.operators.iteration import written
from graphlens.session import run_dir

#: Words of the shortest passage that is removed wherever it stands.
LEAST_WORDS = 25
#: Words of the shortest whole line that is removed; shorter ones recur by chance.
LEAST_LINE_WORDS = 3
#: Runs of words that a task hands over at once.
BLOCK_RUNS = 200_000

_SPACE = np.array([chr(i).isspace() for i in range(0x3001)] + [False])
_RUN = np.dtype([("digest", "<u4"), ("start", "<i4"), ("end", "<i4")])
_BUNDLES = "key long, doc_id long, place long, word int, words int, runs binary"
_LATER = "place long, doc_id long, word int, last_word int, start int, end int, first_doc_id long, first_start int"


def word_bounds(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends, and the number of its line."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    edges = np.flatnonzero(np.diff(_SPACE[np.minimum(points, len(_SPACE) - 1)], prepend=True, append=True))
    return edges[::2], edges[1::2], np.searchsorted(np.flatnonzero(points == 10), edges[::2])


def _joined(values: np.ndarray, span: int, size: int, join: Callable) -> np.ndarray:
    """Values of all runs of ``size`` words from those of all runs of ``span`` words."""
    while span < size:
        step = min(span, size - span)
        values, span = join(values[:-step], values[step:]), span + step
    return values


def text_bundles(text: str, least_words: int, least_line_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(keys, first words, words of a run, runs in each bundle, runs)`` of a text, for its passages and for its short lines."""
    starts, ends, line = word_bounds(text)
    hashes = word_hashes(text.lower().split())
    if len(hashes) >= least_words:
        few = max(1, least_words // 3)
        parts = _joined(hashes, 1, few, lambda a, b: scramble(a) + b)
        digests = scramble(_joined(parts, few, least_words, lambda a, b: scramble(a) + b))
        keys = _joined(parts, 1, least_words - few + 1, np.minimum)
        runs = np.empty(len(keys), _RUN)
        runs["digest"], runs["start"], runs["end"] = digests >> np.uint64(32), starts[:len(keys)], ends[least_words - 1:]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        yield keys[first], first, np.full(len(first), least_words), np.diff(first, append=len(keys)), runs
    first = np.flatnonzero(np.diff(line, prepend=-1))
    words = np.diff(first, append=len(line))
    short = (words >= least_line_words) & (words < least_words)
    first, words = first[short], words[short]
    found = [xxhash.xxh3_128_intdigest(hashes[a:a + n].tobytes()) for a, n in zip(first.tolist(), words.tolist())]
    runs = np.empty(len(first), _RUN)
    runs["digest"], runs["start"], runs["end"] = [x & 0xFFFFFFFF for x in found], starts[first], ends[first + words - 1]
    yield np.array([x >> 64 for x in found], np.uint64), first, words, np.ones(len(first), np.int64), runs


def _bundles(placed: DataFrame, least_words: int, least_line_words: int) -> DataFrame:
    def block(held: list[tuple]) -> pa.RecordBatch:
        doc_ids, places, parts = zip(*held)
        keys, first, words, sizes, runs = (np.concatenate(x) for x in zip(*parts))
        rows = np.repeat(np.arange(len(held)), [len(p[0]) for p in parts])
        offsets = np.append(0, np.cumsum(sizes) * _RUN.itemsize).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(offsets), pa.py_buffer(runs.tobytes())])
        return pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(doc_ids, pa.int64()).take(pa.array(rows)), pa.array(np.array(places, np.int64)[rows]),
             pa.array(first.astype(np.int32)), pa.array(words.astype(np.int32)), packed], ["key", "doc_id", "place", "word", "words", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, n = [], 0
            for place, doc_id, text in zip(*(batch.column(c) for c in ("place", "doc_id", "text"))):
                for part in text_bundles(text.as_py() or "", least_words, least_line_words):
                    held.append((doc_id.as_py(), place.as_py(), part))
                    n += len(part[-1])
                if n >= BLOCK_RUNS:
                    yield block(held)
                    held, n = [], 0
            if held:
                yield block(held)
    return placed.select("place", "doc_id", "text").mapInArrow(run, _BUNDLES)


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that stand earlier too, from bundles in the order of keys and places; neighbours in a bundle are one row."""
    last_key, seen, seen_starts, seen_docs = None, np.zeros(0, np.int64), np.zeros(0, np.int32), pa.array([], pa.int64())
    for batch in batches:
        if not batch.num_rows:
            continue
        key, place, word, words = (batch.column(c).to_numpy() for c in ("key", "place", "word", "words"))
        packed = batch.column("runs").to_pylist()
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // _RUN.itemsize
        runs, row = np.frombuffer(b"".join(packed), _RUN), np.repeat(np.arange(len(key)), sizes)
        group = np.cumsum(np.append(key[0] != last_key, key[1:] != key[:-1]))  # 0 goes on from the batch before
        if group[0]:
            seen, seen_starts, seen_docs = seen[:0], seen_starts[:0], seen_docs[:0]
        held = len(seen)
        codes, first, back = np.unique(np.append(seen, group[row] << 32 | runs["digest"]), return_index=True, return_inverse=True)
        starts, docs = np.append(seen_starts, runs["start"]), pa.concat_arrays([seen_docs, batch.column("doc_id")])
        doc_of = np.append(np.arange(held), held + row)
        origin = first[back[held:]]
        at = np.flatnonzero(origin != np.arange(held, held + len(runs)))
        if len(at):
            begins = np.append(True, (np.diff(at) != 1) | (np.diff(row[at]) != 0))
            a, b = at[begins], at[np.append(begins[1:], True)]
            word_of = word - (np.cumsum(sizes) - sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(place[row[a]]), batch.column("doc_id").take(pa.array(row[a])), pa.array((word_of[row[a]] + a).astype(np.int32)),
                 pa.array((word_of[row[b]] + b + words[row[b]] - 1).astype(np.int32)), pa.array(runs["start"][a]), pa.array(runs["end"][b]),
                 docs.take(pa.array(doc_of[origin[a]])), pa.array(starts[origin[a]])],
                ["place", "doc_id", "word", "last_word", "start", "end", "first_doc_id", "first_start"])
        kept = first[codes >> 32 == group[-1]]
        last_key, seen = key[-1], codes[codes >> 32 == group[-1]] & 0xFFFFFFFF
        seen_starts, seen_docs = starts[kept], docs.take(pa.array(doc_of[kept]))


def _placed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``place``, a number that tells rows apart, also those with one id."""
    rows = located(docs)
    return rows.select(*docs.columns, F.xxhash64("_file", "_row").alias("place"))


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, least_line_words: int = LEAST_LINE_WORDS) -> DataFrame:
    """The passages to remove, one row each.

    ``doc_id, start, end, n_words`` say where it stands, ``first_doc_id`` and
    ``first_start`` where its beginning stands first, and ``place`` tells rows
    with one id apart.  Null, empty and blank texts have no passages; a null
    id comes after all others.  Only ``doc_id`` and ``text`` are used.
    """
    bundles = _bundles(_placed(docs.select("doc_id", "text")), least_words, least_line_words)
    in_order = bundles.repartition("key").sortWithinPartitions("key", F.col("doc_id").asc_nulls_last(), "place", "word")
    by_word = Window.partitionBy("place").orderBy("word", "last_word")
    reached = F.max("last_word").over(by_word.rowsBetween(Window.unboundedPreceding, -1))
    later = in_order.mapInArrow(_later, _LATER).withColumn("apart", F.coalesce(F.col("word") > reached + 1, F.lit(True)).cast("int"))
    passages = later.withColumn("passage", F.sum("apart").over(by_word.rowsBetween(Window.unboundedPreceding, 0))).groupBy("place", "passage").agg(
        F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("end").alias("end"),
        (F.max("last_word") - F.min("word") + 1).cast("long").alias("n_words"),
        F.min(F.struct("word", "last_word", "first_doc_id", "first_start")).alias("first"))
    return passages.select("doc_id", "start", "end", "n_words", "first.first_doc_id", "first.first_start", "place")


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS, least_line_words: int = LEAST_LINE_WORDS) -> DataFrame:
    """``docs`` with the repeated passages cut from ``text`` and kept in ``removed`` with their offsets.

    ``removed`` is an array of ``(start, end)`` in the original text, null
    where nothing was cut.  A column of that name in ``docs`` is replaced.
    """
    rows = _placed(docs.drop("removed"))
    found = repeated_passages(rows.select("doc_id", "text"), least_words, least_line_words)
    cuts = found.groupBy("place").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    cuts = written(cuts, run_dir(docs.sparkSession, "repeated_passages_removed"))

    def cut(texts: pd.Series, removed: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, removed):
            if spans is not None:
                edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(text)]
                text = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append(text)
        return pd.Series(out, dtype=object)
    placed = rows.join(broadcast_if_small(cuts), "place", "left")
    text = F.pandas_udf(cut, "string")("text", "removed").alias("text")
    return placed.select(*[text if c == "text" else F.col(c) for c in docs.columns if c != "removed"], "removed")
