"""Spelling variants, source mixes and whitening against plain Python, on small made-up rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from graphlens.llm.documents import located
from graphlens.llm.source_mix import fill_budget, mixed, mixed_documents
from graphlens.llm.spelling_variants import edits, spelling_variants
from graphlens.llm.whitening import bidiagonal_svd, fit_whitening, whiten

DOCS = "doc_id long, text string, source string, word string, n long"


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_forms(words):
    found = {}
    for w, n in words.items():
        near = [v for v in words if one_edit_apart(w, v)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        found[w] = (best if best and words[best] >= 5 * n else None, n, len(near))
    return found


@pytest.mark.parametrize("frequent", [0.02, 0.3, 10.0])
def test_spelling_variants_equal_a_comparison_of_all_pairs(spark, frequent):
    draw, words = random.Random(3), Counter()
    for _ in range(60):
        word = "".join(draw.choice(["an", "th", "é", "o", "rr", "st"]) for _ in range(draw.randrange(4, 8)))
        for n in (400, 60, 9, 6, 4):
            words[word] += n
            i = draw.randrange(len(word))  # a made-up typing error on the last one
            word = draw.choice([word[:i] + word[i + 1:], word[:i] + "a" + word[i:], word[:i] + "ß" + word[i + 1:]])
    text = [" ".join([w.capitalize() if w[0].isascii() else w] * n) for w, n in words.items()]
    rows = [(i, t, None, "clash", 1) for i, t in enumerate([*text, None, "", "-- 12 ..", "short"])]
    found = {r.word: r for r in spelling_variants(spark.createDataFrame(rows, DOCS), frequent=frequent).collect()}
    forms = expected_forms({w: n for w, n in words.items() if n >= 5 and len(w) >= 6})
    assert {w: (r.form, r.n, r.n_near) for w, r in found.items()} == forms
    for w, r in found.items():
        while forms[w][0]:
            w = forms[w][0]
        assert r.root == w
        assert r.form_n == (found[r.form].n if r.form else None)


def test_words_one_edit_apart_always_meet_in_a_list():
    draw = random.Random(4)
    frequent = {a + b for a in "^abc" for b in "abc$"} | {"abc", "aba", "bab$"}
    for _ in range(3000):
        a = "".join(draw.choice("abc") for _ in range(draw.randrange(2, 9)))
        i = draw.randrange(len(a))
        b = draw.choice([a[:i] + a[i + 1:], a[:i] + draw.choice("abcd") + a[i + 1:]])
        if a != b:
            lists = {(p, k) for p, taken, k in edits(a, frequent) if taken}
            assert lists & {(p, k) for p, _, k in edits(b, frequent)}


def test_spelling_variants_of_nothing(spark):
    assert spelling_variants(spark.createDataFrame([], DOCS)).count() == 0


@pytest.fixture(scope="module")
def mix_rows(spark):
    """Made-up rows: null, empty and very long texts, repeated rows, null ids and sources, and one source with a third of all rows."""
    draw = random.Random(1)
    rows = [(i, "word " * draw.randrange(1, 60), draw.choice(["a", "b", "c", "é", "hot", "hot"]), "clash", 1) for i in range(3000)]
    rows += [(5000, "w " * 9_000, "hot", "clash", 1), (None, "x y", None, None, None), (None, None, None, None, None), (1, "", "", "clash", 1)]
    return spark.createDataFrame(rows + rows[:50] + [(9, "same text", "hot", "clash", 1)] * 1500, DOCS)


def reshared(sizes, weights=(3, 1, 2)):
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sources)}
    left, targets = 1.5 * sum(sizes.values()), {}
    while len(targets) < len(sources):
        level = left / sum(weight[s] for s in sources if s not in targets)
        over = [s for s in sources if s not in targets and level * weight[s] > 2 * sizes[s]]
        if not over:
            return targets | {s: level * weight[s] for s in sources if s not in targets}
        targets |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
    return targets


def test_each_source_gets_its_target(mix_rows):
    rows = mixed(mix_rows).collect()
    assert len(rows) == mix_rows.count()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert r.copies in (0, 1, 2)
    want = reshared(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 1 for s in want if s is not None)


def test_the_mix_is_the_same_again_and_has_whole_rows(mix_rows):
    stored = located(mix_rows).drop("_file", "_row")
    first, again = (Counter(map(str, mixed(stored).drop("_file", "_row").collect())) for _ in range(2))
    assert first == again
    whole = mixed_documents(stored)
    assert whole.columns == mix_rows.columns
    assert whole.count() == sum(r.copies for r in mixed(stored).collect())


def test_a_mix_of_nothing(spark):
    nothing = spark.createDataFrame([], DOCS)
    assert mixed(nothing).count() == 0
    assert mixed_documents(nothing).count() == 0
    blank = spark.createDataFrame([(1, " ", "a", "", 1), (2, None, None, "", 1)], DOCS)
    assert [(r.size, r.target, r.copies) for r in mixed(blank).collect()] == [(0, 0.0, 0)] * 2


def test_budgets_are_met_when_lengths_allow():
    draw = np.random.default_rng(2)
    for _ in range(200):
        lengths = np.unique(draw.integers(1, 40, draw.integers(1, 12)))
        counts = draw.integers(1, 9, len(lengths))
        budget = int(draw.integers(0, lengths @ counts + 1))
        taken = fill_budget(lengths, counts, budget)
        assert (taken >= 0).all()
        assert (taken <= counts).all()
        assert abs(int(lengths @ taken) - budget) <= lengths.max() / 2 + 1
    lengths, counts = np.arange(1, 5000), np.full(4999, 3)
    assert lengths @ fill_budget(lengths, counts, 20_000_001) == 20_000_001
    # lengths far beyond the width of a table
    assert fill_budget(np.array([10**6, 3 * 10**6]), np.array([5, 5]), 9_000_000) @ [10**6, 3 * 10**6] == 9_000_000


VECTORS = "vec_id long, embedding array<float>, whitened int"


@pytest.mark.parametrize("rank", [12, 5])
def test_whitening_equals_an_eigendecomposition(spark, rank):
    draw = np.random.default_rng(rank)
    good = (draw.standard_normal((400, rank)) @ (draw.standard_normal((rank, 12)) * 2)).astype(np.float32)
    if rank < 12:
        good = (np.round(good[:, :rank] * 64) @ draw.integers(-2, 3, (rank, 12)) / 64).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(good)] + [(i, good[0].tolist(), 1) for i in range(300)]
    bad = [(-1, None, 1), (-2, [None] * 12, 1), (-3, [float("nan")] + [0.0] * 11, 1), (-4, [float("inf")] * 12, 1), (-5, [], 1), (-6, [1.0], 1)]
    table = spark.createDataFrame(rows + bad, VECTORS)
    model = fit_whitening(table.select("embedding"))
    x = np.floor(64 * np.array([v for _, v, _ in rows], float)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.mean(axis=0)
    variances = np.linalg.eigvalsh(centred.T @ centred / len(distinct))[::-1]
    kept = len(model.variances)
    assert kept == rank
    assert model.n == len(distinct)
    assert model.variances == pytest.approx(variances[:kept], rel=1e-9)
    assert model.identity_error < 1e-9
    assert model.explained.sum() == pytest.approx(1)
    found = {(r.vec_id, i): r.w for i, r in enumerate(table.select("vec_id", whiten(model)("embedding").alias("w")).collect())}
    assert all((w is None) == (i < 0) for (i, _), w in found.items())
    white = np.array([w.whitened for w in found.values() if w])
    assert [w.deviation for w in found.values() if w] == np.square(len(distinct) * x - distinct.sum(axis=0)).sum(axis=1).tolist()
    assert white @ np.diag(np.sqrt(model.variances)) @ model.components.T == pytest.approx(x - distinct.mean(axis=0), abs=1e-6)


def test_equal_singular_values_are_all_found():
    x = np.vstack([np.eye(8) * 3, -np.eye(8) * 3])
    _, values = bidiagonal_svd(lambda p: (x.T @ (x @ p), float(np.square(x @ p).sum())), 8, float(np.square(x).sum()), 4)
    assert values[:4] == pytest.approx([np.sqrt(18)] * 4)


def test_whitening_without_vectors_or_variance(spark):
    assert fit_whitening(spark.createDataFrame([(1, None, 1)], VECTORS).select("embedding")) is None
    same = spark.createDataFrame([(1, [1.0, 2.0], 1)] * 3, VECTORS)
    model = fit_whitening(same.select("embedding"))
    assert (model.n, model.components.shape) == (1, (2, 0))
    assert [r[0].whitened for r in same.select(whiten(model)("embedding")).collect()] == [[]] * 3


def test_one_long_document_does_not_spoil_the_budget():
    lengths, counts = np.array([*range(1, 60), 50_000]), np.array([9] * 59 + [1])
    for budget in (500, 10_000, 50_100, 60_000, 65_000):
        best = min(abs(budget - 50_000 * k - min(max(budget - 50_000 * k, 0), 15_930)) for k in (0, 1))
        assert abs(lengths @ fill_budget(lengths, counts, budget) - budget) <= best
