"""Text edge lists: one ``src dst`` pair per line, ``#`` comments.

Lines may come from text files (``spark.read.text``) or from a table with one
line per row.  Parsing is all Column expressions, so it runs inside
whole-stage code generation and splits across as many tasks as the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens.functions.ids import strip_one_cr
from graphlens.graph import endpoints

# A data line: optional blanks, two decimal integers (optional leading minus)
# separated by blanks, then nothing or blanks and further fields.  \z is the
# absolute end, and (?s) lets further fields hold any character; Java's $ would also match before a final carriage return.
_PAIR_PATTERN = r"(?s)^[ \t]*(-?[0-9]+)[ \t]+(-?[0-9]+)(?:[ \t].*)?\z"
_BLANK_PATTERN = r"^[ \t]*\z"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``(line)``, line ends removed by the reader."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def scan_text_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Lines whose first character is not ``#``, text unchanged."""
    return lines.where(~F.col(column).startswith("#")).select(F.col(column).alias("line"))


def classify_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Tag each line as comment, blank, valid or invalid and parse valid pairs.

    Adds ``kind``, ``src`` and ``dst``.  One trailing carriage return is
    dropped first.  A data line is trimmed of spaces and tabs and split on
    runs of them; it is valid when its first two fields are decimal integers
    that fit a signed 64-bit value (further fields are ignored).  One
    anchored pattern both checks and extracts the two fields, so the work per
    line stays small even where the optimizer repeats the expression.
    """
    text = strip_one_cr(F.col(column))
    staged = lines.select(F.col(column).alias("line"), text.alias("_text"))
    pair = F.col("_text").rlike(_PAIR_PATTERN)
    parsed = staged.select(
        "line", "_text",
        F.when(pair, F.regexp_extract("_text", _PAIR_PATTERN, 1).try_cast("bigint")).alias("src"),
        F.when(pair, F.regexp_extract("_text", _PAIR_PATTERN, 2).try_cast("bigint")).alias("dst"),
    )
    kind = (
        F.when(F.col("line").startswith("#"), F.lit("comment"))
        .when(F.col("_text").rlike(_BLANK_PATTERN), F.lit("blank"))
        .when(F.col("src").isNotNull() & F.col("dst").isNotNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
    return parsed.select("line", kind.alias("kind"), "src", "dst")


@dataclass(frozen=True)
class EdgeListLoad:
    """Result of parsing an edge list: edges, vertices, rejects and line counts."""
    edges: DataFrame
    vertices: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def load_edge_list(lines: DataFrame, column: str = "line") -> EdgeListLoad:
    """Parse edge-list lines into a graph, keeping invalid lines aside.

    Edges are ``(src, dst)`` as stored, repeats and self-loops kept; vertices
    are the distinct endpoints; ``quarantine`` holds the invalid lines with
    their text; ``counts`` has one row per line kind.
    """
    return load_classified(classify_lines(lines, column))


def load_classified(tagged: DataFrame) -> EdgeListLoad:
    """``load_edge_list`` from lines already tagged by ``classify_lines``."""
    edges = tagged.where(F.col("kind") == "valid").select("src", "dst")
    quarantine = tagged.where(F.col("kind") == "invalid").select("line")
    counts = tagged.groupBy("kind").agg(F.count(F.lit(1)).alias("n_lines"))
    return EdgeListLoad(edges, endpoints(edges), quarantine, counts)
