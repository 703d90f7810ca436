"""Tables from commented comma-separated files.

Lines that start with ``#`` are comments, except inside quoted text.  Fields
go by position.  An empty field is NULL, ``""`` is an empty text, and quoted
text may hold commas, doubled quotes and line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stands for NULL while a file is parsed, to tell it from an empty text.
_NULL = "\ue000null\ue000"


def _checked(field: T.StructField) -> Column:
    raw = F.col(field.name)
    if field.dataType == T.StringType():
        return raw
    value = raw.try_cast(field.dataType)
    bad = F.raise_error(F.format_string(f"%s is not a value of {field.name}", raw)).cast(field.dataType)
    return F.when(raw.isNull() | value.isNotNull(), value).otherwise(bad)


def read_commented_csv(spark: SparkSession, path: str, schema: str, line_end: str = "\r\n") -> DataFrame:
    """The records of a file, or of a folder of files, as typed rows.

    A record with a missing or extra field, or with a value that its type
    cannot hold, fails the job, even one that only counts rows.  As quoted
    text may hold line breaks, one task reads a file from end to end: large
    tables should come as many files.
    """
    fields = T.StructType.fromDDL(schema).fields
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in fields])
    parsed = spark.read.csv(path, schema=text, lineSep=line_end, comment="#", quote='"', escape='"', multiLine=True, mode="FAILFAST",
                         nullValue=_NULL, emptyValue="", header=False, enforceSchema=True)
    # the parser leaves a zero character where quoted text holds a line end
    raw = parsed.select(*[F.replace(F.col(f.name), F.lit("\0"), F.lit(line_end)).alias(f.name) for f in fields])
    # a filter is never pruned away, unlike a column that nobody reads
    sound = F.lit(True)
    for f in fields:
        sound = sound & F.coalesce(_checked(f).cast("string") != _NULL, F.lit(True))
    return raw.where(sound).select(*[_checked(f).alias(f.name) for f in fields])
