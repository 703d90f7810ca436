"""User-defined propagation on the social and flight graphs.

Two uses of the generic message-passing operator with rules given as Column
expressions: on the social graph every vertex learns the smallest id that
can reach it or that it can reach (messages both ways), on the flight graph
every airport learns its fewest flights from hub airport 1 (messages along
the flights).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens.graph import endpoints
from graphlens.operators.pregel import propagate
from graphlens.plans.common import job_store, table
from graphlens.plans.flights import hops_from_hub


def smallest_linked_id(spark: SparkSession, base_dir: str) -> DataFrame:
    e = table(spark, base_dir, "social_edge").select("src", "dst")
    store = job_store(spark, "social_smallest_linked_id", [e])
    return store.result(lambda: propagate(
        endpoints(e), e,
        initial_value=F.col("id"), initial_msg=F.lit(None).cast("long"),
        update=lambda value, msg: F.least(value, msg), merge=F.min,
        send_to_dst=lambda sv, dv, edge: F.when(sv < dv, sv),
        send_to_src=lambda sv, dv, edge: F.when(dv < sv, dv),
        store=store))


def user_defined_propagation(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(graph, id, value)``: social smallest linked id and flight hops from hub 1."""
    social = smallest_linked_id(spark, base_dir).select(F.lit("social").alias("graph"), "id", "value")
    flights = hops_from_hub(spark, base_dir).select(F.lit("flight").alias("graph"), "id",
                                                    F.col("hops").alias("value"))
    return social.unionByName(flights)
