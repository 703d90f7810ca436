"""Iterative jobs stopped part-way resume from their last written round."""

from __future__ import annotations

import pytest

from graphlens.operators.iteration import RoundLimitExceeded, RoundStore
from graphlens.operators.shortest_paths import shortest_paths
from graphlens.session import run_dir

CHAIN_WITH_CYCLE = [(i, i + 1) for i in range(20)] + [(20, 5), (3, 17), (9, 2)]


def edges(spark):
    return spark.createDataFrame(CHAIN_WITH_CYCLE, "src bigint, dst bigint")


def test_shortest_paths_resume(spark):
    store = RoundStore(spark, run_dir(spark, "resume_sp"))
    with pytest.raises(RoundLimitExceeded):
        shortest_paths(edges(spark), 0, store=store, max_rounds=4)
    resumed = sorted(map(tuple, shortest_paths(edges(spark), 0, store=RoundStore(spark, store.path)).collect()))
    fresh = sorted(map(tuple, shortest_paths(edges(spark), 0,
                                             store=RoundStore(spark, run_dir(spark, "sp"))).collect()))
    assert resumed == fresh
