"""Groups of words that differ by one typing error, over an index of variable-length grams.

Grams that occur in many words are too common to tell words apart, so they go
into a dictionary of frequent grams and are extended: the gram at a place of a
word is the shortest one from there that is not frequent.  A gram depends only
on the letters that it covers, so an edit changes just the grams around its
place, and a word one edit away has all the others.  Each word is therefore
listed once for each place of an edit, under the grams that this edit leaves
alone.  A join merges the lists, and every pair that meets is compared letter
by letter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphlens.operators.iteration import written
from graphlens.session import run_dir

#: Lengths of grams, word ends included.
SHORTEST, LONGEST = 2, 6
#: A gram is frequent if it occurs more often than this share of the number of words.
FREQUENT = 0.02
#: Distinct words that a task counts before it hands them over.
WORDS_HELD = 300_000

#: Latin-1 letters, A-Z in lower case; everything else separates words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def word_counts(docs: DataFrame, length: int = 6) -> DataFrame:
    """``(word, n)``: how often each run of letters of at least ``length`` occurs in ``text``.

    Letters are A-Z, a-z and U+00C0 to U+00FF; A-Z count as lower case.  A
    null or empty text has no words.
    """
    def table(found: Counter) -> pa.RecordBatch:
        kept = {w.decode("latin-1"): n for w, n in found.items() if len(w) >= length}
        return pa.RecordBatch.from_arrays([pa.array(list(kept), pa.string()), pa.array(list(kept.values()), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update((text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split())
                if len(found) > WORDS_HELD:
                    yield table(found)
                    found = Counter()
        yield table(found)
    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame, share: float = FREQUENT) -> set[str]:
    """Grams that occur more often than ``share`` times the number of words.

    A word has at most ``LONGEST`` grams for each letter, so however many
    words there are, this set holds no more than that times their mean length
    divided by ``share``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for word in batch.column(0).to_pylist():
                s = f"^{word}$"
                found.update(s[p:e] for p in range(len(s)) for e in range(p + SHORTEST, min(len(s), p + LONGEST) + 1))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["gram", "n"])
    counts = words.select("word").mapInArrow(run, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r.gram for r in counts.where(F.col("n") > share * words.count()).collect()}


def grams_of(word: str, frequent: set[str]) -> list[str]:
    """The gram at each place of ``^word$``: the shortest that is not frequent, or the longest there is."""
    s, out = f"^{word}$", []
    for p in range(len(s) - SHORTEST + 1):
        e = p + SHORTEST
        while e < min(len(s), p + LONGEST) and s[p:e] in frequent:
            e += 1
        out.append(s[p:e])
    return out


def edits(word: str, frequent: set[str]) -> list[tuple[int, int, int]]:
    """``(place, taken, key)`` for each edit of a word; the key stands for the grams that the edit leaves alone.

    With ``taken`` = 1 the letter at ``place`` goes or is replaced, with 0 a
    letter comes in before it.
    """
    grams = grams_of(word, frequent)
    before, after = [0], [0]  # hashes of the first grams, and of the last
    for g in grams:
        before.append(xxhash.xxh3_64_intdigest(g, before[-1]))
    for g in reversed(grams):
        after.append(xxhash.xxh3_64_intdigest(g, after[-1]))
    after.reverse()
    out, whole = [], 0
    for i in range(1, len(word) + 2):  # places in ^word$
        while whole < len(grams) and whole + len(grams[whole]) <= i:  # later grams never end earlier
            whole += 1
        for taken in (0, 1) if i <= len(word) else (0,):
            rest = after[min(i + taken, len(grams))]
            key = xxhash.xxh3_64_intdigest(b"%d %d %d" % (i, before[whole], rest))
            out.append((i - 1, taken, key - (1 << 63)))
    return out


def near_words(words: DataFrame, frequent: set[str]) -> DataFrame:
    """``(word, other, other_n)`` for each two words of ``(word, n)`` that are one edit apart, both ways round."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 5000):
                part = batch.slice(start, 5000)
                found = [edits(w, frequent) for w in part.column(0).to_pylist()]
                of_word = pa.array([i for i, rows in enumerate(found) for _ in rows], pa.int32())
                place, taken, key = zip(*(row for rows in found for row in rows)) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(of_word) for c in part.columns), pa.array(place, pa.int32()), pa.array(taken, pa.int32()), pa.array(key, pa.int64())],
                    ["word", "n", "place", "taken", "key"])
    listed = words.select("word", "n").mapInArrow(run, "word string, n long, place int, taken int, key long")
    a, b = listed.alias("a"), listed.where("taken = 1").alias("b")
    # replaced letters meet from both words; of equal neighbours, only the first counts as the one that went
    same = """a.key = b.key and a.place = b.place and left(a.word, a.place) = left(b.word, b.place)
        and substring(a.word, a.place + 1 + a.taken) = substring(b.word, b.place + 2)
        and if(a.taken = 1, a.word < b.word, b.place = 0 or substring(b.word, b.place, 1) <> substring(b.word, b.place + 1, 1))"""
    both = F.explode(F.array(F.struct(F.col("a.word"), F.col("b.word").alias("other"), F.col("b.n").alias("other_n")),
                             F.struct(F.col("b.word"), F.col("a.word").alias("other"), F.col("a.n").alias("other_n"))))
    return a.join(b, F.expr(same)).select(both.alias("pair")).select("pair.*")


def _last_forms(forms: DataFrame, ratio: int, folder: str) -> DataFrame:
    """``(word, root)`` from ``(word, form, form_n)``: the end of each chain of forms, in steps that double."""
    most = forms.agg(F.max("form_n")).first()[0] or 1
    links = max(1, math.ceil(math.log(most, ratio)))  # each form is ``ratio`` times as common
    roots = forms.select("word", F.col("form").alias("root"))
    for i in range(math.ceil(math.log2(links + 1))):
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"{folder}/roots={i}")
    return roots


def spelling_variants(docs: DataFrame, length: int = 6, least: int = 5, ratio: int = 5, frequent: float = FREQUENT) -> DataFrame:
    """For each word of ``docs.text`` the more common word that it is probably a misspelling of.

    Words have at least ``length`` letters and occur ``least`` times or more
    (see ``word_counts``).  ``n_near`` words are one inserted, deleted or
    replaced letter away.  ``form`` is the most common of them, the first in
    code-point order among equals, if it occurs at least ``ratio`` times as
    often as the word; it is null otherwise.  ``root`` is where the chain of
    forms ends.  Repeated rows count each time; other columns are not read; a table without words gives
    no rows.
    """
    def best(other_n: Column, other: Column) -> Column:
        return F.min(F.struct((-other_n).alias("minus_n"), other.alias("form")))
    folder = run_dir(docs.sparkSession, "spelling_variants")
    words = written(word_counts(docs, length).where(F.col("n") >= least), f"{folder}/words")
    near = near_words(words, frequent_grams(words, frequent)).groupBy("word").agg(
        F.count("*").alias("n_near"), best(F.col("other_n"), F.col("other")).alias("best"))
    likely = -F.col("best.minus_n") >= ratio * F.col("n")
    found = written(words.join(near, "word", "left").select(
        "word", F.when(likely, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(likely, -F.col("best.minus_n")).alias("form_n")), f"{folder}/forms")
    roots = _last_forms(found.where("form is not null"), ratio, folder)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
