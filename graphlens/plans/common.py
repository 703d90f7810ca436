"""Helpers shared by the jobs in this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphlens.operators.iteration import RoundStore
from graphlens.session import run_dir
from graphlens.sources.tables import read_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def new_run(spark: SparkSession, job: str) -> RoundStore:
    """A folder of its own for one run of a job that writes tables.

    What an earlier run wrote, or another user's run at the same time, is
    never touched.
    """
    return RoundStore(spark, run_dir(spark, job), job=job)


def job_store(spark: SparkSession, job: str, inputs: list[DataFrame], params: dict | None = None) -> RoundStore:
    """The resumable store of one job on one input."""
    return RoundStore(spark, run_dir(spark, job, inputs, params), job=job)
