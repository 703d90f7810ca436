"""Stream sources and idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens.session import hadoop_fs, list_dirs, path_exists

_BATCH = "batch="


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1000,
                   with_position: bool = False) -> DataFrame:
    """Read Parquet files as a stream: a folder of files, or one file.

    A micro-batch takes up to ``max_files_per_trigger`` whole files.
    ``with_position`` adds ``_file`` and ``_row`` (the row's index within its
    file), which fix the arrival order inside a file.
    """
    fs, hpath = hadoop_fs(spark, path)
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(hpath).isFile():
        source = hpath.getParent().toString()
        reader = reader.option("pathGlobFilter", hpath.getName())
    else:
        source = path
    schema = spark.read.parquet(path).schema
    df = reader.schema(schema).parquet(source)
    if with_position:
        df = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    return df


def run_available(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None] | None = None,
                  output_mode: str = "update", path: str | None = None, fmt: str = "parquet") -> None:
    """Process everything available now, then stop.

    With ``sink`` each micro-batch goes to ``sink(batch_df, batch_id)``;
    otherwise rows are appended to the file sink at ``path``, which commits
    each batch exactly once.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if sink is not None:
        q = writer.outputMode(output_mode).foreachBatch(sink).start()
    else:
        q = writer.outputMode("append").format(fmt).option("path", path).start()
    q.awaitTermination()


def batch_path(path: str, batch_id: int) -> str:
    return f"{path}/{_BATCH}{batch_id:09d}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; a replay overwrites it."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def completed_batches(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(n[len(_BATCH):]) for n in list_dirs(spark, path)
                  if n.startswith(_BATCH) and path_exists(spark, f"{path}/{n}/_SUCCESS"))


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All written micro-batches with their ``batch_id``."""
    done = completed_batches(spark, path)
    if not done:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("long"))
    return (spark.read.parquet(*[batch_path(path, b) for b in done])
            .withColumn("batch_id", F.regexp_extract(F.col("_metadata.file_path"), _BATCH + r"(\d+)", 1).cast("long")))


def latest_per_key(spark: SparkSession, path: str, schema, keys: list[str]) -> DataFrame:
    """The newest row per key from an update-mode log of micro-batches."""
    rows = read_batches(spark, path, schema)
    values = [c for c in schema.fieldNames() if c not in keys]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return best.select(*keys, *[F.col("_v")[c].alias(c) for c in values])
