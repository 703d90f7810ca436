"""Approximate aggregates: distinct counts and quantiles in one pass.

Both are mergeable sketches with map-side partial aggregation, so their
memory per task is fixed however many rows or groups there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01, by: list[str] | None = None) -> DataFrame:
    """HyperLogLog++ estimate of the distinct values of ``column`` (per group when ``by``)."""
    est = F.approx_count_distinct(column, rsd).cast("double").alias("estimate")
    return df.groupBy(*by).agg(est) if by else df.agg(est)


def approx_quantiles(df: DataFrame, column: str, probabilities: tuple[float, ...],
                     accuracy: int = 100_000) -> DataFrame:
    """``(p, value)`` per probability; the rank error is at most ``n / accuracy``."""
    qs = df.agg(F.percentile_approx(column, list(probabilities), accuracy).alias("q"))
    return qs.select(F.posexplode("q").alias("i", column)).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("p"),
        F.col(column).cast("long").alias(column))


def distinct_per_group(df: DataFrame, column: str, by: list[str]) -> DataFrame:
    """Exact distinct count per group as ``estimate``, in two aggregations.

    Distinct ``(group, value)`` pairs are formed first (combined on the map
    side), then counted per group, so no group's values are ever held in
    one set.  Sketches miscount small groups by one value, which no
    relative error bound tolerates; this never does.
    """
    pairs = df.select(*by, column).where(F.col(column).isNotNull()).distinct()
    return pairs.groupBy(*by).agg(F.count(F.lit(1)).cast("double").alias("estimate"))
