"""Secret scans: fixed patterns, and strings that look random to a character model.

Two first-order Markov models give the chance of each character after the one
before it, one for random strings and one for ordinary words and identifiers.
A long token whose log-likelihood ratio speaks for the random model is a
secret, as is everything the fixed patterns find.
"""

from __future__ import annotations

import builtins
import re
import string
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Tokens that the character models judge: long, and not just a number.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?![0-9]+(?![A-Za-z0-9+/_=-]))[A-Za-z0-9+/_=-]{20,}")

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_CODES = np.full(256, len(ALPHABET), np.int64)
_CODES[list(ALPHABET.encode())] = np.arange(len(ALPHABET))

#: Most documents that a sample may have.
MOST_SAMPLED = 1_000_000
#: Documents whose words train the model of ordinary tokens, at most.
SAMPLE_DOCUMENTS = 2_000
#: Log-likelihood ratio from which a token is a secret.
LEAST_RATIO = 10.0


@dataclass
class RandomnessModel:
    ratio: np.ndarray
    """For each pair of neighbouring characters, how much it speaks for a random string."""

    def __call__(self, token: str) -> float:
        codes = _codes(token)
        return float(self.ratio[codes[:-1], codes[1:]].sum())


def _codes(token: str) -> np.ndarray:
    return np.concatenate([[len(ALPHABET)], _CODES[np.frombuffer(token.encode("ascii", "replace"), np.uint8)]])


def pair_counts(tokens: Iterable[str]) -> np.ndarray:
    """How often each character follows another one, or starts a token."""
    counts = np.zeros((len(ALPHABET) + 1, len(ALPHABET) + 1), np.int64)
    for token in tokens:
        codes = _codes(token)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return counts


def randomness_model(ordinary: np.ndarray, rare: np.ndarray) -> RandomnessModel:
    """The model from the ``pair_counts`` of ordinary tokens and of random ones."""
    counts = np.stack([ordinary, rare]) + 0.5
    chance = np.log(counts / counts.sum(2, keepdims=True))
    return RandomnessModel(chance[1] - chance[0])


def fit_randomness(samples: Iterable[tuple[str, bool]]) -> RandomnessModel:
    """Count character pairs in samples that are labelled random (true) or ordinary."""
    samples = list(samples)
    return randomness_model(*(pair_counts(t for t, is_random in samples if is_random == label) for label in (False, True)))


def identifiers_of(word: str) -> list[str]:
    """A word and names as programmers and shops build them from it, with capitals and numbers."""
    h, name = zlib.crc32(word.encode()), word.capitalize()
    return [word, f"{word}{name}{h % 10 ** (1 + h % 4)}", f"{word}{h % 3000}{word}_{h % 97}", f"{word}_{word}-{word}"]


def random_samples(n: int = 6_000, seed: int = 11) -> list[tuple[str, bool]]:
    """Strings drawn from the alphabets that keys and digests are written in."""
    draw = np.random.default_rng(seed)
    alphabets = [string.hexdigits[:16], string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/",
                 string.ascii_uppercase + string.digits]
    return [("".join(draw.choice(list(alphabets[i % 4]), draw.integers(20, 64))), True) for i in range(n)]


def library_names() -> list[str]:
    """Names that programmers gave to the functions and classes of well-known libraries."""
    return sorted({n for library in (builtins, np, pd, pa, F) for n in dir(library) if len(n) >= 4})


def fit_on_documents(docs: DataFrame, rows: int = SAMPLE_DOCUMENTS) -> RandomnessModel:
    """Train on generated random strings and on the longer words of a sample of documents.

    Each distinct word, and each of the ``library_names``, counts once with the ``identifiers_of`` it.  Words
    with digits are left out, as they may be secrets.  Only
    the counts of character pairs reach the driver.
    """
    if rows > MOST_SAMPLED:
        raise ValueError(f"a sample has at most {MOST_SAMPLED} documents")
    picked = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).distinct()

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {w for t in batch.column(0).to_pylist() for w in re.findall(r"[A-Za-z_-]{6,}", t or "")}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["word"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(pair_counts(i for w in b.column(0).to_pylist() for i in identifiers_of(w)) for b in batches)
        where = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(where), pa.array(np.ravel(counts)[where])], ["pair", "n"])
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text").mapInArrow(words, "word string").distinct()
    ordinary = pair_counts(i for n in library_names() for i in identifiers_of(n)).ravel()
    for r in sample.mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        ordinary[r.pair] += r.n
    return randomness_model(ordinary.reshape(len(ALPHABET) + 1, -1), pair_counts(t for t, _ in random_samples()))


def find_secrets(text: str | None, model: RandomnessModel | None = None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, ordered by start and then by kind."""
    text = text or ""
    low = text.lower()
    found = []
    if any(h in low for h in ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if model:
        known = list(found)
        found += [("random", *m.span()) for m in TOKEN.finditer(text)
                  if not any(a <= m.start() and m.end() <= b for _, a, b in known) and model(m[0]) >= LEAST_RATIO]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(model: RandomnessModel | None) -> Callable[[Column], Column]:
    """A column function from texts to arrays of spans; null texts have none."""
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t, model)] for t in texts], dtype=object)
    return F.pandas_udf(scan, "array<struct<kind:string,start:long,end:long>>")


def without_secrets(model: RandomnessModel | None, mask: str = "[secret]") -> Callable[[Column], Column]:
    """A column function that puts a mask in place of each secret; other texts, and null, stay as they are."""
    def masked(text: str | None) -> str | None:
        spans = find_secrets(text, model)
        if not spans:
            return text
        parts, done = [], 0
        for _, start, end in spans:
            if start >= done:
                parts += [text[done:start], mask]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(t) for t in texts], dtype=object)
    return F.pandas_udf(clean, "string")
