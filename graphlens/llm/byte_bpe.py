"""Byte-level BPE encoding and decoding on numpy matrices.

A text is cut into pieces by a split pattern and each piece is encoded by
itself.  Distinct pieces are gathered in buckets of similar length, one
padded matrix of token ids for each bucket.  In every round each row merges
its leftmost pair of the lowest rank; pairs are looked up in a hash table,
the row closes up, and rows without a pair left drop out.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NONE = np.int64(2**62)
#: Longest piece, in bytes, that goes into a matrix.
MATRIX_WIDTH = 256
#: Cells of a matrix, and bytes of text and ids that a task remembers, at most.
MATRIX_CELLS = 200_000
KNOWN_BYTES = 30_000_000
#: What Python needs to remember a chunk of text, besides its letters and ids.
CHUNK_OVERHEAD = 200

_SPACES_MEET = re.compile(r"\s (?!\S)")
_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")


def word_keys(text: str) -> list[str]:
    """Cut a text before spaces, only where the split pattern cuts as well.

    A chunk is mostly one word.  One that starts with its only space is named
    by what follows; any other gets a space in front.
    """
    if _SPACES_MEET.search(text):
        return [c[1:] if c[:1] == " " and " " not in c[1:] else " " + c for c in _BETWEEN_WORDS.split(text)]
    keys = text.split(" ")
    keys[0] = " " + keys[0]
    return keys


class WordMemory:
    """Token ids of texts as the bytes of 32-bit numbers, remembering those of chunks that come again."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self.encode = encode
        self.known: dict[str, bytes] = {}
        self.held = 0

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        if self.held > KNOWN_BYTES:
            self.known.clear()
            self.held = 0
        rows = [word_keys(t or "") for t in texts]
        new = list(set().union(*rows) - self.known.keys())
        ids = list(self.encode([k[1:] if k[:1] == " " else " " + k for k in new]))
        self.known.update(zip(new, ids))
        self.held += sum(map(len, new)) + sum(map(len, ids)) + CHUNK_OVERHEAD * len(new)
        return [b"".join(map(self.known.__getitem__, row)) for row in rows]


class PairTable:
    """Open-addressing hash table from a pair of token ids to the merged token's rank."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        self.bits = max(4, int(len(rank)).bit_length() + 2)
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NONE)
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]  # of keys with one slot, the last is written
            self.ranks[slots[free]] = rank[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = rank[placed]
            keys, rank, slots = keys[~placed], rank[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs, ``NONE`` for those that don't merge; a negative id is padding."""
        out = np.full(left.shape, NONE)
        todo = np.flatnonzero((left >= 0) & (right >= 0))
        keys = (left.ravel()[todo] << 32) | right.ravel()[todo]
        slots = self._slot(keys)
        flat = out.reshape(-1)
        while len(todo):
            found = self.keys[slots]
            hit = found == keys
            flat[todo[hit]] = self.ranks[slots[hit]]
            on = ~hit & (found != -1)
            todo, keys, slots = todo[on], keys[on], (slots[on] + 1) & (len(self.keys) - 1)
        return out


def read_ranks(lines: list[bytes]) -> dict[bytes, int]:
    """Tokens and their ranks: a base64 token and a number on each line."""
    return {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}


class TokenBytes:
    """Decoder: the bytes of every token in one row."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = dict(sorted((r, t) for t, r in ranks.items()))
        self.lengths = np.zeros(max(tokens) + 1, np.int64)
        self.lengths[list(tokens)] = [len(t) for t in tokens.values()]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(tokens.values()), np.uint8)

    def decode(self, ids: np.ndarray, at_once: int = 50_000) -> bytes:
        """The bytes of a sequence of token ids."""
        out = []
        for i in range(0, len(ids), at_once):
            part = ids[i:i + at_once]
            n = self.lengths[part]
            out.append(self.flat[np.repeat(self.starts[part] - (np.cumsum(n) - n), n) + np.arange(n.sum())].tobytes())
        return b"".join(out)


class ByteBpe:
    """Encoder and decoder for one file of ranks."""

    def __init__(self, rank_lines: list[bytes], pattern: str = SPLIT_PATTERN):
        self.ranks = read_ranks(rank_lines)
        self.split = regex.compile(pattern).findall
        pairs = [(self.ranks[t[:i]], self.ranks[t[i:]], r) for t, r in self.ranks.items() for i in range(1, len(t))
                 if t[:i] in self.ranks and t[i:] in self.ranks]
        self.pairs = PairTable(*np.array(pairs, np.int64).reshape(-1, 3).T)
        self.of_byte = np.array([self.ranks.get(bytes([i]), -1) for i in range(256)], np.int64)
        self.decode = TokenBytes(self.ranks).decode
        self.memory = WordMemory(self._chunks)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; null and empty texts have none."""
        return [np.frombuffer(ids, np.int32) for ids in self.memory(texts)]

    def _chunks(self, chunks: list[str]) -> list[bytes]:
        pieces = [[p.encode() for p in self.split(c)] for c in chunks]
        ids = self._pieces(list({p for row in pieces for p in row}))
        return [b"".join([ids[p] for p in row]) for row in pieces]

    def _pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """The ids of distinct pieces, as the bytes of 32-bit numbers."""
        found = {p: np.int32(self.ranks[p]).tobytes() for p in pieces if p in self.ranks}
        left = sorted((p for p in pieces if p not in found), key=len)
        i = 0
        while i < len(left):
            width = -(-len(left[i]) // 4) * 4
            if width > MATRIX_WIDTH:
                found[left[i]] = self._long_piece(left[i])
                i += 1
                continue
            j = i
            while j < len(left) and len(left[j]) <= width and (j + 1 - i) * width <= MATRIX_CELLS:
                j += 1
            found |= zip(left[i:j], self._bucket(left[i:j], width))
            i = j
        return found

    def _bucket(self, pieces: list[bytes], width: int) -> list[bytes]:
        sizes = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < sizes[:, None], self.of_byte[raw], -1)
        ranks = self.pairs(ids[:, :-1], ids[:, 1:])
        out: list[bytes] = [b""] * len(pieces)
        rows = np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            over = lowest == NONE
            done = ids[over]
            held = done >= 0
            ends, flat = (np.cumsum(held.sum(axis=1)) * 4).tolist(), done[held].astype(np.int32).tobytes()
            for r, start, end in zip(rows[over].tolist(), [0, *ends], ends):
                out[r] = flat[start:end]
            rows, ids, ranks, at, lowest = (x[~over] for x in (rows, ids, ranks, at, lowest))
            if not len(rows):
                break
            n = np.arange(len(rows))
            ids[n, at] = lowest  # a token's id is its rank
            keep = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, keep + (keep > at[:, None]), axis=1)
            ids = np.concatenate([ids, np.full((len(rows), 1), -1)], axis=1)
            keep = np.arange(ranks.shape[1] - 1)
            ranks = np.take_along_axis(ranks, keep + (keep >= at[:, None]), axis=1)
            ranks = np.concatenate([ranks, np.full((len(rows), 1), NONE)], axis=1)
            ranks[n, at] = self.pairs(ids[n, at], ids[n, at + 1])
            before = at > 0
            ranks[n[before], at[before] - 1] = self.pairs(ids[n[before], at[before] - 1], ids[n[before], at[before]])
        return out

    def _long_piece(self, piece: bytes) -> bytes:
        """One long row; a round merges all places of the lowest pair, from the left."""
        ids = self.of_byte[np.frombuffer(piece, np.uint8)]
        while len(ids) > 1:
            ranks = self.pairs(ids[:-1], ids[1:])
            lowest = ranks.min()
            if lowest == NONE:
                break
            at = np.flatnonzero(ranks == lowest)
            # in a run of one repeated id, every other place is taken already
            new_run = np.concatenate([[True], np.diff(at) > 1])
            in_run = np.arange(len(at)) - np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            at = at[in_run % 2 == 0]
            ids[at] = lowest
            ids = np.delete(ids, at + 1)
        return ids.astype(np.int32).tobytes()


def read_lines(path: str) -> list[bytes]:
    with open(path, "rb") as f:
        return f.read().splitlines()


def _blocks(texts: pd.Series, rows: int = 500) -> Iterator[list[str | None]]:
    for i in range(0, len(texts), rows):
        yield texts.iloc[i:i + rows].tolist()


def encoder(rank_lines: list[bytes], pattern: str = SPLIT_PATTERN) -> Callable[[Column], Column]:
    """A column function from texts to arrays of token ids; a null text has none."""
    def encode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = ByteBpe(rank_lines, pattern)
        for texts in parts:
            yield pd.Series([ids for block in _blocks(texts) for ids in bpe.encode(block)], dtype=object)
    return F.pandas_udf(encode, "array<int>")


def decoder(rank_lines: list[bytes]) -> Callable[[Column], Column]:
    """A column function from arrays of token ids to bytes."""
    def decode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = TokenBytes(read_ranks(rank_lines))
        for rows in parts:
            yield pd.Series([None if ids is None else tokens.decode(np.asarray(ids, np.int64)) for ids in rows], dtype=object)
    return F.pandas_udf(decode, "binary")


def round_trip(docs: DataFrame, rank_lines: list[bytes], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``(doc_id, ids, decoded)``: the token ids of each text and the bytes they decode to, in one pass.

    ``encoder`` and ``decoder`` in turn give the same with two Python workers in
    every task.  Few texts at a time wait in memory here.  A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(rank_lines, pattern)
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                ids = bpe.encode(part.column(1).to_pylist())
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array([bpe.decode(row) for row in ids], pa.binary())],
                    ["doc_id", "ids", "decoded"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
