"""Column helpers for text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tidied(col: str) -> Column:
    """The text without white space at its ends and with one blank for each run inside; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(col, r"\p{IsWhite_Space}+", " ")), F.lit(""))
