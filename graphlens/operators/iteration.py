"""Resumable rounds for iterative graph jobs.

Each completed round of an iterative job is written as a table below the
job's folder (``round=00012``).  Reading the written table back cuts the
lineage, so plans stay small however many rounds run, and a job that is
stopped resumes from its last completed round instead of starting again.
Written tables live on the shared storage of ``spark.checkpoint.dir``, so
they survive the loss of executors (unlike cached or locally checkpointed
data).
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphlens.session import list_dirs, path_exists, remove_path, run_dir

_PREFIX = "round="


class RoundStore:
    """The written rounds of one iterative job."""

    def __init__(self, spark: SparkSession, path: str | None = None, job: str = "job"):
        self.spark = spark
        self.path = path if path is not None else run_dir(spark, job)
        self._written: list[int] = []
        self._inputs: list[str] = []

    def _round_path(self, r: int) -> str:
        return f"{self.path}/{_PREFIX}{r:05d}"

    def completed(self) -> list[int]:
        rounds = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith(_PREFIX):
                r = int(name[len(_PREFIX):])
                if path_exists(self.spark, self._round_path(r) + "/_SUCCESS"):
                    rounds.append(r)
        return sorted(rounds)

    def latest(self) -> tuple[int, DataFrame] | None:
        """The last completed round and its table, or None."""
        rounds = self.completed()
        if not rounds:
            return None
        return rounds[-1], self.load(rounds[-1])

    def load(self, r: int) -> DataFrame:
        return self.spark.read.parquet(self._round_path(r))

    def load_all(self) -> DataFrame:
        """The rows of all completed rounds."""
        return self.spark.read.parquet(*[self._round_path(r) for r in self.completed()])

    def save(self, r: int, df: DataFrame, keep: int | None = 2, metrics: dict | None = None) -> DataFrame:
        """Write round ``r`` and return it read back from storage.

        ``metrics`` maps names to aggregate Columns that are computed while
        the round is written (no extra job); their values are left in
        ``self.metrics``.  Rounds this run wrote more than ``keep`` rounds
        ago are removed; with ``keep=None`` all of them stay.
        """
        if metrics:
            obs = Observation(f"round_{r}")
            df = df.observe(obs, *[c.alias(k) for k, c in metrics.items()])
            df.write.mode("overwrite").parquet(self._round_path(r))
            self.metrics = obs.get
        else:
            df.write.mode("overwrite").parquet(self._round_path(r))
            self.metrics = None
        self._written.append(r)
        for old in [w for w in self._written if keep is not None and w <= r - keep]:
            remove_path(self.spark, self._round_path(old))
            self._written.remove(old)
        return self.load(r)

    def stable_input(self, name: str, df: DataFrame) -> DataFrame:
        """A loop input that later rounds can recompute identically.

        Frames read straight from files are used as they are; anything
        computed (parsed, joined, aggregated) is written once and read back.
        """
        if reads_files_directly(df):
            return df
        if not path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
            self._inputs.append(f"{self.path}/{name}")
        return self.save_table(name, df)

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a named side table of the job once and read it back."""
        path = f"{self.path}/{name}"
        if not path_exists(self.spark, path + "/_SUCCESS"):
            df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def result(self, compute: Callable[[], DataFrame]) -> DataFrame:
        """The job's finished result; ``compute`` is called only when there is none.

        Rounds and loop inputs that this run wrote are removed afterwards,
        as the result no longer needs them.
        """
        path = f"{self.path}/result"
        if not path_exists(self.spark, path + "/_SUCCESS"):
            compute().write.mode("overwrite").parquet(path)
            for done in [self._round_path(r) for r in self._written] + self._inputs:
                remove_path(self.spark, done)
            self._written, self._inputs = [], []
        return self.spark.read.parquet(path)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table and return it read back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def reads_files_directly(df: DataFrame) -> bool:
    """True when the plan only projects, filters and unions file scans.

    Such a frame is already backed by reliable storage and recomputes
    cheaply and identically, so it needs no written copy.
    """
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    nodes = {m.group(0) for m in (re.search(r"[A-Za-z]+", line) for line in plan.splitlines()) if m}
    return nodes <= {"Project", "Filter", "Union", "Relation"} and "Relation" in nodes


class RoundLimitExceeded(RuntimeError):
    """An iterative job hit its safety limit before converging."""


class PartitionedArcs:
    """A loop-invariant edge table, hash-partitioned on its join key and kept.

    Joins in later rounds then shuffle only the (smaller) vertex state to meet
    the edges where they already are.  Because a kept table is no longer a
    shuffle that adaptive execution could split, heavy keys are salted here:
    a key holding more than ``1 / (4 * partitions)`` of all edges (so there
    are fewer than ``4 * partitions`` of them, a bounded table) has its edges
    dealt out to sub-partitions in proportion to their number, each about the
    size of an average partition, and only its state row is repeated once per
    sub-partition.  Lost cached blocks are rebuilt from the written table
    the edges were read from.
    """

    def __init__(self, arcs: DataFrame, key: str = "src"):
        spark = arcs.sparkSession
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.key = key
        total = arcs.count()
        threshold = max(total // (4 * n), 1)
        # fewer than 4 * n keys can each hold more than total / (4 * n) edges
        heavy = [(k, -(-c * n // total)) for k, c in arcs.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") > threshold).select(key, "_n").collect()]
        salts = spark.createDataFrame(heavy, T.StructType([T.StructField(key, arcs.schema[key].dataType),
                                                           T.StructField("_salts", T.LongType())]))
        self.heavy_salts = salts.select(key, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_salts") - 1)).alias("_salt")) \
            if heavy else None
        # the edges come straight from files, so a repeated task numbers its rows the same way
        dealt = F.pmod(F.monotonically_increasing_id(), F.col("_salts"))
        salted = arcs.join(F.broadcast(salts), key, "left").select(*arcs.columns, F.coalesce(dealt, F.lit(0)).alias("_salt"))
        self.df = salted.repartition(n, key, "_salt").persist(StorageLevel.MEMORY_AND_DISK)

    def join(self, side: DataFrame) -> DataFrame:
        """Inner join ``side`` (keyed by the same column) to the edges; ``_salt`` is dropped.

        Each partition looks its edges up in a hash table of its part of
        ``side``; a sort-merge join would sort all edges again in each round.
        """
        if self.heavy_salts is None:
            keyed = side.withColumn("_salt", F.lit(0).cast("long"))
        else:
            keyed = side.join(F.broadcast(self.heavy_salts), self.key, "left") \
                .withColumn("_salt", F.coalesce(F.col("_salt"), F.lit(0)))
        return self.df.join(keyed.hint("shuffle_hash"), [self.key, "_salt"]).drop("_salt")

    def unpersist(self) -> None:
        self.df.unpersist()


def partitioned_arcs(arcs: DataFrame, key: str = "src") -> PartitionedArcs:
    return PartitionedArcs(arcs, key)
