"""Id namespacing and small per-row transforms, all as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the id range reserved for each vertex kind when kinds share one id space.
ID_SPAN = 10**12


def namespace_ids(key: Column | str, offset: int, span: int = ID_SPAN,
                  what: str = "key") -> Column:
    """Shift a source key into its kind's id range ``[offset, offset + span)``.

    NULL stays NULL.  A key outside ``[0, span)`` fails the job when the row
    is evaluated, rather than silently colliding with another kind's ids.
    """
    k = (F.col(key) if isinstance(key, str) else key).cast("long")
    return (
        F.when(k.isNull(), F.lit(None).cast("long"))
        .when((k < 0) | (k >= F.lit(span)),
              F.raise_error(F.format_string(f"{what} %s lies outside [0, {span})", k)).cast("long"))
        .otherwise(k + F.lit(offset))
    )


def split_attribute(col: Column | str, delimiter: str = ":") -> Column:
    """The part of a delimited value before the first delimiter (all of it if none)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, delimiter, 1)


def classify_kind(kind: Column | str, classes: dict[str, str], default: str | None = None) -> Column:
    """Map a vertex kind to a class label with a CASE expression."""
    c = F.col(kind) if isinstance(kind, str) else kind
    expr = None
    for k, v in classes.items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def strip_one_cr(col: Column | str) -> Column:
    """Drop one trailing carriage return left by CRLF line ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
