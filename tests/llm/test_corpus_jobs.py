"""The ready-made corpus jobs against plain Python, and on tables without rows or labels."""

from __future__ import annotations

import hashlib
import json
import os
import re
import zlib
from collections import Counter, defaultdict

import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from graphlens.llm import jobs, secret_scan
from graphlens.llm.byte_bpe import SPLIT_PATTERN, read_ranks

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
SPACE = " \t\n\x0b\x0c\r"
#: Made-up texts with made-up credentials; the last one is a literal special token.
TEXTS = [None, "", " \n\t", "a b c", "abc", "password = hunter2hunter2", "é" * 30 + " token: 'abcdef' AKIA" + "Z" * 20, "one two " * 40,
         "0123456789abcdef" * 3, "line one here\nline one here\n#*$%&|<>", "<|endoftext|> and more", "word " * 3000]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of documents with odd texts and repeated rows, and one with empty tables."""
    full, empty = (str(tmp_path_factory.mktemp(n)) for n in ("full", "empty"))
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(TEXTS)] + [(3, "a b c", "en", None, None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{full}/documents.parquet")
    spark.createDataFrame([(4, 1, 0), (5, 1, 0)], LABELS).write.parquet(f"{full}/labels.parquet")
    spark.createDataFrame([], DOCS).write.parquet(f"{empty}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{empty}/labels.parquet")
    return full, empty


def texts_of(rows):
    return [TEXTS[r.doc_id] or "" for r in rows]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_jobs_on_empty_tables(spark, tables):
    for job in (jobs.quality_verdicts, jobs.quality_scores, jobs.toxic_severity, jobs.secrets, jobs.exact_dedup, jobs.token_ids,
                jobs.packed_sequences, jobs.near_copies, jobs.source_mix, corpus_pipeline.run):
        assert job(spark, tables[1]).collect() == []


def test_verdicts_when_labels_are_all_alike(spark, tables):
    rows = jobs.quality_verdicts(spark, tables[0]).collect()
    for r, text in zip(rows, texts_of(rows)):
        words = re.findall(f"[^{SPACE}]+", text)
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.strip(SPACE)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words, r.base_failed, r.kept) == (len(lines) - len(set(lines)), len(repeated), failed, not failed)
    scores = jobs.quality_scores(spark, tables[0]).collect()
    assert {(r.score, r.predicted) for r in scores} == {(0.5, 1)}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in scores)
    assert not any(r.toxic or r.grade for r in jobs.toxic_severity(spark, tables[0]).collect())


def test_digests_of_equal_texts(spark, tables):
    rows = jobs.exact_dedup(spark, tables[0]).collect()
    bare = [re.sub(f"[{SPACE}]", "", t) for t in texts_of(rows)]
    groups = defaultdict(list)
    for r, b in zip(rows, bare):
        groups[b].append((-len(TEXTS[r.doc_id] or ""), r.doc_id))
    for r, b in zip(rows, bare):
        assert (r.keep_id, r.group_size, r.text_sha256) == (min(groups[b])[1], len(groups[b]), sha(b))


def test_digests_of_token_ids(spark, tables):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        other = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(f.read().splitlines()), special_tokens={})
    rows = jobs.token_ids(spark, tables[0]).collect()
    for r, text in zip(rows, texts_of(rows)):
        ids = other.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(" ".join(map(str, ids))), sha(text))
    pieces = jobs.packed_sequences(spark, tables[0]).collect()
    used = Counter()
    for r in pieces:
        ids = [*other.encode_ordinary(TEXTS[r.doc_id] or ""), 2][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        used[r.sequence_id] += r.length
    assert sum(used.values()) == sum(r.n_tokens + 1 for r in rows)
    assert max(used.values()) <= 1024


def test_digests_of_secrets(spark, tables):
    rows = jobs.secrets(spark, tables[0]).collect()
    patterns = {"assign": r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]{6,})""",
                "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
    for r, text in zip(rows, texts_of(rows)):
        found = sorted((m.start(), list(patterns).index(k), f"{k}:{m.start()}:{m.end()}") for k, p in patterns.items() for m in re.finditer(p, text))
        assert r.base_sha256 == sha(",".join(x for _, _, x in found))
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(x.startswith(k) for _, _, x in found) for k in patterns], json.dumps(text)


def test_random_keys_and_ordinary_identifiers(spark):
    words = "abstract singleton proxy factory message window number colour section without between picture station".split()
    docs = [(i, " ".join(words[i % 5:] + ["x"])) for i in range(40)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    model, again = secret_scan.fit_on_documents(table), secret_scan.fit_on_documents(table.repartition(5))
    assert (model.ratio == again.ratio).all()  # however the table is dealt out

    def share(tokens):
        return sum(bool(secret_scan.find_secrets(t, model)) for t in tokens) / len(tokens)
    assert share([t for t, _ in secret_scan.random_samples(2000, seed=5)]) >= 0.95
    assert share([f"{a}{b.capitalize()}{c.capitalize()}{i}" for i, a in enumerate(words) for b in words for c in words]) < 0.01
    assert share([f"{a}_{b}_{i}x{i * 7}_{c}" for i, a in enumerate(words) for b in words for c in words]) < 0.01


def test_stages_hand_few_texts_to_python_at_once(spark, monkeypatch):
    def sizes(texts: pd.Series) -> pd.Series:
        return pd.Series([str(len(texts))] * len(texts))

    monkeypatch.setattr(secret_scan, "fit_on_documents", lambda docs: None)
    monkeypatch.setattr(secret_scan, "without_secrets", lambda model: F.pandas_udf(sizes, "string"))
    before = spark.conf.get(corpus_pipeline._ROWS_AT_ONCE)
    try:
        docs = spark.range(0, 2_000, 1, 1).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
        at_once = {int(r.text) for r in corpus_pipeline.mask_secrets(spark, docs, "").collect()}
    finally:
        spark.conf.set(corpus_pipeline._ROWS_AT_ONCE, before)
    assert at_once == {corpus_pipeline.TEXTS_AT_ONCE}
