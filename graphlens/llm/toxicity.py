"""Toxicity grades by ordinal regression on the words of a text.

A cumulative-link model gives every text one score, a sum of the weights of
telling words, and compares it with ordered thresholds: the chance that the
grade is above ``k`` is the logistic function of the score less threshold
``k``.  All thresholds share the weights.  The expected severity is the sum
of these chances.

A text's features are its distinct words in lower case and the beginnings of
longer words, which catch inflected forms.  Labels say only whether a text is
toxic, so toxic training texts are graded 1 to 3 by how many telling words
they have, in three classes of about equal size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphlens.llm.text_traits import labelled_rows
from graphlens.operators.iteration import written
from graphlens.session import run_dir

MARKS = ".,;:!?\"'()[]#*$%&|<>"
STEM = 4
GRADES = 3
#: Features that enter the model, at most, and texts that each must occur in.
FEATURES = 3_000
LEAST_TEXTS = 3


def word_features(word: str) -> list[int]:
    """Hashes of a lower-case word and of its beginning."""
    word = word.strip(MARKS)
    found = [xxhash.xxh32_intdigest(word)] if word else []
    return found + [xxhash.xxh32_intdigest(word[:STEM] + "-")] if len(word) > STEM else found


def text_features(text: str) -> list[int]:
    return sorted({f for w in set(text.lower().split()) for f in word_features(w)})


@dataclass
class SeverityModel:
    weights: dict[int, float]
    thresholds: np.ndarray

    def severity(self, scores: np.ndarray) -> np.ndarray:
        """Chances of a grade above 0, 1 and so on, one column each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))


def telling_features(sample: DataFrame) -> np.ndarray:
    """Features that are much more frequent in toxic texts than in others, in ascending order.

    ``sample`` has a label and the features of each text.  They are counted
    in Spark, and only the ``FEATURES`` most telling ones come back: none if a label is missing.
    """
    is_toxic = F.col("label") == 1
    texts = sample.agg(F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("others")).first()
    if not texts.toxic or not texts.others:
        return np.zeros(0, np.int64)
    counted = sample.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count_if(is_toxic).alias("bad"), F.count_if(~is_toxic).alias("good"))
    ratio = F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5) * (texts.others / texts.toxic))
    best = counted.where(F.col("bad") >= LEAST_TEXTS).select("feature", ratio.alias("ratio")).where("ratio > 2")
    return np.sort(np.array([r.feature for r in best.orderBy(F.desc("ratio"), "feature").limit(FEATURES).collect()], np.int64))


def fit_severity(texts: list[np.ndarray], toxic: list[int], telling: np.ndarray, steps: int = 400, rate: float = 0.05) -> SeverityModel:
    """Fit weights and thresholds by Adam steps on the likelihood of the grades.

    ``texts`` holds for each text those of its features that are in ``telling``.
    """
    y = np.asarray(toxic) == 1
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    col = np.searchsorted(telling, np.concatenate(texts).astype(np.int64))
    told = np.bincount(row, minlength=len(texts))
    cuts = np.quantile(told[y], [(k + 1) / GRADES for k in range(GRADES - 1)])
    grade = np.where(y, 1 + np.searchsorted(cuts, told, side="left"), 0)
    params = np.concatenate([np.full(len(telling), 1.0), np.arange(1.0, GRADES + 1)])
    speed, size = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        thresholds = params[len(telling):]
        score = np.bincount(row, params[col], len(texts))
        p = np.ones((len(texts), GRADES + 2))
        p[:, 1:-1] = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -500, 500)))
        p[:, -1] = 0
        at = np.arange(len(texts))
        chance = np.maximum(p[at, grade] - p[at, grade + 1], 1e-9)
        slope = p * (1 - p)
        by_score = (slope[at, grade] - slope[at, grade + 1]) / chance
        by_threshold = np.zeros((len(texts), GRADES + 2))
        by_threshold[at, grade] -= slope[at, grade] / chance
        by_threshold[at, grade + 1] += slope[at, grade + 1] / chance
        gradient = np.concatenate([np.bincount(col, by_score[row], len(telling)), by_threshold[:, 1:-1].sum(0)]) / len(texts)
        gradient[:len(telling)] -= 1e-5 * params[:len(telling)]
        speed, size = 0.9 * speed + 0.1 * gradient, 0.99 * size + 0.01 * gradient**2
        params += rate * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        params[len(telling):] = np.maximum.accumulate(params[len(telling):] + np.arange(GRADES) * 1e-6)
    return SeverityModel(dict(zip(telling.tolist(), params.tolist())), params[len(telling):])


def fit_on_documents(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit on a sample of labelled documents; the driver receives only their telling features.

    Where nothing tells toxic texts from others, every text gets grade 0.
    """
    sample = written(labelled_rows(docs, labels, "toxic", text_features, "array<long>"), run_dir(docs.sparkSession, "toxicity_sample"))
    telling = telling_features(sample)
    if not len(telling):
        return SeverityModel({}, np.full(GRADES, 500.0))

    def told(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in frames:
            yield df.assign(features=[f[np.isin(f, telling)] for f in df["features"]])
    known = sample.mapInPandas(told, sample.schema).toPandas()
    return fit_severity(known["features"].tolist(), known["label"].tolist(), telling)


def severity(model: SeverityModel) -> Callable[[Column], Column]:
    """A column function from texts to ``expected_severity``, the likeliest ``grade`` and ``toxic``.

    Null and empty texts score 0 on all features, so they count as not toxic.
    """
    def grade(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[int, ...]] = {}
        for texts in parts:
            scores = np.zeros(len(texts))
            for i, text in enumerate(texts):
                told: set[int] = set()
                for word in set((text or "").lower().split()):
                    if word not in known:
                        if len(known) > 1_000_000:
                            known.clear()
                        known[word] = tuple(f for f in word_features(word) if f in model.weights)
                    told.update(known[word])
                scores[i] = sum(model.weights[f] for f in told)
            above = model.severity(scores)
            at_least = np.concatenate([np.ones((len(texts), 1)), above, np.zeros((len(texts), 1))], axis=1)
            yield pd.DataFrame({"expected_severity": above.sum(1), "grade": (at_least[:, :-1] - at_least[:, 1:]).argmax(1),
                                "toxic": above[:, 0] >= 0.5})
    return F.pandas_udf(grade, "expected_severity double, grade int, toxic boolean")
