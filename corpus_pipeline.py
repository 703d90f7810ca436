"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote.  The first four return the
columns of ``documents``; the last returns the token ids of all pieces and
their places in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens.llm import line_quality, secret_scan
from graphlens.llm.exact_dedup import without_copies
from graphlens.llm.jaccard_join import one_of_each_group
from graphlens.llm.jobs import vocabulary
from graphlens.llm.sequence_packing import packed
from graphlens.operators.iteration import written
from graphlens.session import run_dir
from graphlens.sources.tables import read_table

#: Rows that Spark hands to Python at once.  They wait in memory on both sides with their whole texts.
TEXTS_AT_ONCE = 500
_ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"


def few_texts_at_once(spark: SparkSession) -> None:
    """Lower the session's limit of rows handed to Python, unless it is lower already.

    It stays so, as a stage's result is only computed when it is written.
    """
    if not 0 < int(spark.conf.get(_ROWS_AT_ONCE)) <= TEXTS_AT_ONCE:
        spark.conf.set(_ROWS_AT_ONCE, str(TEXTS_AT_ONCE))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    few_texts_at_once(spark)
    return line_quality.good_documents(docs, line_quality.fit_on_documents(docs, read_table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    few_texts_at_once(spark)
    return one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mask in place of passwords, keys and tokens; every document stays."""
    few_texts_at_once(spark)
    clean = secret_scan.without_secrets(secret_scan.fit_on_documents(docs))
    masked = docs.withColumn("text", clean("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all documents and pack them into sequences of 1024 tokens."""
    few_texts_at_once(spark)
    return packed(docs, vocabulary())


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, sf_dir), f"{folder}/stage={i}")
    return docs
