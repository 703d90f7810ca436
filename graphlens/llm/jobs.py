"""Ready-made corpus jobs: each takes a session and a folder of tables and returns a DataFrame."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens.llm import line_quality, quality_rank, secret_scan, toxicity
from graphlens.llm.byte_bpe import read_lines, round_trip
from graphlens.llm.exact_dedup import exact_copies
from graphlens.llm.jaccard_join import similar_documents
from graphlens.llm.repeated_passages import repeated_passages
from graphlens.llm.sequence_packing import packed
from graphlens.llm.source_mix import mixed
from graphlens.llm.url_filter import Rule, judge_urls
from graphlens.llm.whitening import fit_whitening, whiten
from graphlens.sources.tables import read_table

#: Hosts and paths whose pages are kept out or let in.
URL_RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
             Rule("allow", "org", "/fr/")]


def exact_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """For each document, which of the documents with an equal text stays."""
    found = exact_copies(read_table(spark, tables, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 90 per cent of their three-word shingles."""
    return similar_documents(read_table(spark, tables, "documents"), words=3, percent=90)


def vocabulary() -> list[bytes]:
    """The ranks of a byte-level BPE, from the folder that the environment variable TOKENIZER_DIR names."""
    return read_lines(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of the token ids of each document and of the bytes they decode to."""
    found = round_trip(read_table(spark, tables, "documents"), vocabulary())
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Places of all documents in training sequences of 1024 tokens, with a checksum of the token ids."""
    def checksum(ids: pa.Array) -> pa.Array:
        raw, ends = memoryview(ids.values.to_numpy().astype("<u4")).cast("B"), (ids.offsets.to_numpy() * 4).tolist()
        return pa.array([zlib.crc32(raw[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
    pieces = packed(read_table(spark, tables, "documents"), vocabulary())
    return pieces.select("doc_id", "piece", "start", "length", F.arrow_udf(checksum, "long")("ids").alias("ids_crc32"), "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts of each document, and whether the quality rules keep it."""
    docs = read_table(spark, tables, "documents")
    field = line_quality.fit_on_documents(docs, read_table(spark, tables, "labels"))
    judged = docs.select("doc_id", line_quality.quality_rules(field)("text").alias("found"))
    return judged.select("doc_id", "found.*")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score of each document, from a model that never saw a third of the labels."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality_rank.fit_on_documents(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_rank.quality_score(model)("text").alias("score"))
    return scored.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxic_severity(spark: SparkSession, tables: str) -> DataFrame:
    """Expected severity and grade of each document, and whether it counts as toxic."""
    docs = read_table(spark, tables, "documents")
    model = toxicity.fit_on_documents(docs, read_table(spark, tables, "labels"))
    graded = docs.select("doc_id", toxicity.severity(model)("text").alias("found"))
    return graded.select("doc_id", "found.*")


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, places and a digest of the secrets in each document."""
    docs = read_table(spark, tables, "documents")
    found = docs.select("doc_id", secret_scan.secret_spans(secret_scan.fit_on_documents(docs))("text").alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.expr(f"filter(found, s -> s.kind = '{k}')")).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    base = listed(F.filter("found", lambda s: s["kind"] != "random"))
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the url rules let each page in, and which rule says so."""
    return judge_urls(read_table(spark, tables, "pages").select("page_id", "url"), URL_RULES).drop("url")


def passages_to_remove(spark: SparkSession, tables: str) -> DataFrame:
    """Passages that an earlier document has already, with their offsets and where they stay."""
    return repeated_passages(read_table(spark, tables, "documents")).drop("place")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document go into a mix that holds each source at its target weight."""
    found = mixed(read_table(spark, tables, "documents"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The embeddings along their 16 largest principal components, each scaled to unit variance: one row for each value."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors.select("embedding"))
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    values = vectors.select("vec_id", whiten(model)("embedding").alias("found")).where("found is not null").select(
        "vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
    explained = F.element_at(F.array(*map(F.lit, model.explained.tolist())), F.col("place") + 1)
    return values.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                         explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))
