"""Numbers that describe a piece of text, and labelled samples to fit models on."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
_CLASSES = (SYMBOLS, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"|", b".,;:")

#: Labelled rows that a model is fitted on, at most.
SAMPLE_ROWS = 10_000


def count_of(raw: bytes, characters: bytes) -> int:
    """How often any of the given ASCII characters occurs."""
    return len(raw) - len(raw.translate(None, characters))


def traits(raw: bytes) -> list[float]:
    """Length, shares of character classes, share of distinct words, and word length."""
    words, n = raw.split(), max(len(raw), 1)
    many = max(len(words), 1)
    return [np.log1p(len(words)), *(count_of(raw, c) / n for c in _CLASSES), len(set(words)) / many,
            np.log1p(len(raw) / many), float(raw.rstrip().endswith((b".", b"!", b"?")))]


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, features: Callable[[str], object], kind: str,
                  rows: int = SAMPLE_ROWS) -> DataFrame:
    """``label, features`` of at most ``rows`` labelled documents, the same ones on each run.

    Rows are picked by a hash of their id.  ``features`` runs in the tasks;
    ``kind`` is its SQL type.  Labels or ids that are null are left out.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in frames:
            yield pd.DataFrame({"label": df["label"], "features": [features(t or "") for t in df["text"]]})
    return (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("label", "text")
            .mapInPandas(run, f"label int, features {kind}"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, features: Callable[[str], object], kind: str,
                    rows: int = SAMPLE_ROWS) -> tuple[list[int], list]:
    """The labels and features of ``labelled_rows``, for features of a few numbers each."""
    found = labelled_rows(docs, labels, label, features, kind, rows).toPandas()
    return found["label"].tolist(), found["features"].tolist()
