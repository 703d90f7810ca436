"""Quality rules: lines are marked as content or boilerplate and the share of content decides.

Fixed rules reject texts that are very short or mostly repeat themselves.
The others are read as a sequence of lines.  A linear-chain conditional
random field scores each line by its traits and each pair of neighbours by
their marks; Viterbi decoding finds the best marks for the whole text.  A
document stays when enough of its words stand in content lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphlens.llm.documents import window_hashes, word_hashes, words_of
from graphlens.llm.text_traits import SYMBOLS, count_of, labelled_sample, traits

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
#: Share of the words that must stand in content lines.
MIN_CONTENT = 0.5
#: Lines of one training sequence; longer texts give several sequences.
SEQUENCE_LINES = 40
#: Labelled documents that the field is fitted on, at most.
SAMPLE_ROWS = 4_000


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a run of ``window`` words which the text has twice or more."""
    runs = window_hashes(word_hashes(words), window)
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    if not len(starts):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


@dataclass
class LineField:
    """A chain of two marks, 0 for boilerplate and 1 for content."""

    weights: np.ndarray
    """What each trait of a line, and a constant, speak for content."""
    moves: np.ndarray
    """Scores of a mark (row) followed by a mark (column)."""
    mean: np.ndarray
    scale: np.ndarray

    def emissions(self, lines: list[list[float]]) -> np.ndarray:
        x = (np.asarray(lines, float) - self.mean) / self.scale
        return x @ self.weights[:-1] + self.weights[-1]

    def decode(self, lines: list[list[float]]) -> list[int]:
        """The most likely marks of all lines together (Viterbi)."""
        (stay0, go1), (go0, stay1) = self.moves.tolist()
        boilerplate, content, came = 0.0, 0.0, []
        for k, e in enumerate(self.emissions(lines).tolist()):
            if k:
                from0, from1 = content + go0 > boilerplate + stay0, content + stay1 >= boilerplate + go1
                came.append((int(from0), int(from1)))
                boilerplate, content = (max(boilerplate + stay0, content + go0), max(boilerplate + go1, content + stay1))
            content += e
        marks = [int(content >= boilerplate)]
        for back in reversed(came):
            marks.append(back[marks[-1]])
        return marks[::-1]


def fit_line_field(sequences: list[list[list[float]]], marks: list[int], steps: int = 150, rate: float = 0.1) -> LineField:
    """Maximise the likelihood of the marks, one for all lines of a sequence, by Adam steps."""
    cut = [(s[i:i + SEQUENCE_LINES], m) for s, m in zip(sequences, marks) for i in range(0, len(s), SEQUENCE_LINES)]
    n = np.array([len(s) for s, _ in cut])
    every = np.concatenate([np.asarray(s, float) for s, _ in cut])
    mean, scale = every.mean(0), every.std(0) + 1e-3
    x = np.zeros((len(cut), n.max(), every.shape[1] + 1))
    there = np.arange(n.max()) < n[:, None]
    x[there] = np.concatenate([(every - mean) / scale, np.ones((len(every), 1))], axis=1)
    y = np.array([m for _, m in cut])
    # each class counts as much as the other, however many lines it has
    share = np.where(y == 1, 0.5 / max(n[y == 1].sum(), 1), 0.5 / max(n[y == 0].sum(), 1))
    wanted = np.einsum("s,st,stf->f", share * y, there, x)
    moved = np.zeros((2, 2))
    np.add.at(moved, (y, y), share * (n - 1))
    params = np.zeros(x.shape[2] + 4)
    speed, size = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        content, pairs = _expected(x @ params[:-4], params[-4:].reshape(2, 2), there)
        gradient = np.concatenate([wanted - np.einsum("s,st,stf->f", share, content, x),
                                   (moved - np.einsum("s,sij->ij", share, pairs)).ravel()]) - 1e-3 * params
        speed, size = 0.9 * speed + 0.1 * gradient, 0.99 * size + 0.01 * gradient**2
        params += rate * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return LineField(params[:-4], params[-4:].reshape(2, 2), mean, scale)


def _expected(emissions: np.ndarray, moves: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of content for each line, and expected pairs of marks, by forward-backward sums."""
    n, lines = emissions.shape
    score = np.stack([np.zeros_like(emissions), emissions], axis=2)
    ahead, back = np.zeros((n, lines, 2)), np.zeros((n, lines, 2))
    ahead[:, 0] = score[:, 0]
    for t in range(1, lines):
        ahead[:, t] = np.logaddexp(ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1]) + score[:, t]
    for t in range(lines - 2, -1, -1):
        after = score[:, t + 1] + back[:, t + 1]
        back[:, t] = np.where(there[:, t + 1, None], np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1]), 0)
    whole = np.logaddexp(ahead[:, 0, 0] + back[:, 0, 0], ahead[:, 0, 1] + back[:, 0, 1])
    content = np.where(there, np.exp(ahead[:, :, 1] + back[:, :, 1] - whole[:, None]), 0)
    after = (score + back)[:, 1:]
    both = np.exp(np.minimum(ahead[:, :-1, :, None] + moves + after[:, :, None, :] - whole[:, None, None, None], 0))
    return content, np.where(there[:, 1:, None, None], both, 0).sum(1)


def line_traits(text: str) -> list[list[float]]:
    """Traits of each line that has a word."""
    return [traits(x) for x in text.encode().split(b"\n") if x.split()]


def fit_on_documents(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit the field on labelled documents: lines of good ones are content, of poor ones boilerplate.

    Without lines of both kinds every line counts as content, so the fixed rules alone decide.
    """
    marks, lines = labelled_sample(docs, labels, "quality", line_traits, "array<array<double>>", SAMPLE_ROWS)
    used = [(m, [list(x) for x in s]) for m, s in zip(marks, lines) if len(s)]
    if not {0, 1} <= {m for m, _ in used}:
        n = len(traits(b""))
        return LineField(np.zeros(n + 1), np.zeros((2, 2)), np.zeros(n), np.ones(n))
    return fit_line_field([s for _, s in used], [m for m, _ in used])


def quality_rules(field: LineField) -> Callable[[Column], Column]:
    """A column function from texts to word counts and a verdict.

    ``base_failed`` is true for fewer than ten words or more than 20 per cent
    repeated words; so null, empty and blank texts fail.  ``kept`` also needs
    the content share.
    """
    def judge(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share", "base_failed", "kept"]
        for texts in parts:
            yield pd.DataFrame([_judged(field, t or "") for t in texts], columns=names)
    return F.pandas_udf(judge, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                               "content_share double, base_failed boolean, kept boolean")


def _judged(field: LineField, text: str) -> tuple:
    raw, words = text.encode(), words_of(text)
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    share = 0.0
    if words:
        lines = [x for x in raw.split(b"\n") if x.split()]
        marks = field.decode([traits(x) for x in lines])
        share = sum(len(x.split()) for x, m in zip(lines, marks) if m) / len(words)
    return (len(words), len(text) - count_of(raw, b" \t\n\x0b\x0c\r"), count_of(raw, SYMBOLS), repeated_lines(text), repeated,
            share, failed, not failed and share >= MIN_CONTENT)


def good_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """The rows of ``docs`` whose texts pass the rules."""
    def keep(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([_judged(field, t or "")[-1] for t in texts], dtype=bool)
    return docs.where(F.pandas_udf(keep, "boolean")("text"))
