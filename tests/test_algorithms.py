"""Iterative algorithms against plain-Python versions on small graphs, including odd ones."""

from __future__ import annotations

import math
from hypothesis import strategies as st

from graphlens.operators.components import connected_components
from graphlens.operators.iteration import RoundStore
from graphlens.operators.shortest_paths import shortest_paths
from graphlens.session import run_dir

KITE = [(1, 2), (2, 3), (3, 1), (3, 4)]
NOISY_KITE = KITE + [(1, 2), (2, 1), (3, 3)]
DIAMOND = [(1, 2, 1), (1, 3, 1), (2, 4, 1), (3, 4, 1), (1, 4, 5)]
PAIR = [(1, 2)]
CHAIN = [(i, i + 1) for i in range(59)]


def edge_frame(spark, edges, weighted=False):
    schema = "src bigint, dst bigint, weight bigint" if weighted else "src bigint, dst bigint"
    return spark.createDataFrame(edges, schema)


def vertex_frame(spark, ids):
    return spark.createDataFrame([(v,) for v in ids], "id bigint")


def fresh_store(spark, job):
    return RoundStore(spark, run_dir(spark, job), job=job)


def test_diamond_prefers_lighter_then_smaller_path(spark):
    e = edge_frame(spark, DIAMOND, weighted=True)
    res = {r.id: (r.distance, r.path) for r in shortest_paths(e, 1, weight="weight",
                                                              store=fresh_store(spark, "sp")).collect()}
    assert res[4] == (2.0, [1, 2, 4])
    assert res[1] == (0.0, [1])


def test_absent_source_leaves_everything_unreachable(spark):
    e = edge_frame(spark, KITE)
    res = shortest_paths(e, 0, store=fresh_store(spark, "sp")).collect()
    assert all(r.distance == float("inf") and r.path == [] for r in res)


def test_chain_components_and_distances(spark):
    e = edge_frame(spark, CHAIN)
    comp = {r.component for r in connected_components(e, store=fresh_store(spark, "cc")).collect()}
    assert comp == {0}
    sp = {r.id: r.distance for r in shortest_paths(e, 0, store=fresh_store(spark, "sp")).collect()}
    assert all(sp[i] == i for i in range(60))


def test_components_resume_from_written_rounds(spark):
    e = edge_frame(spark, CHAIN)
    store = fresh_store(spark, "cc")
    first = sorted(connected_components(e, store=store).collect())
    again = sorted(connected_components(e, store=RoundStore(spark, store.path)).collect())
    assert first == again


small_multigraphs = st.lists(
    st.tuples(st.integers(0, 11), st.integers(0, 11), st.integers(0, 4)), min_size=0, max_size=30)


def test_component_rounds_hold_links_between_centres_only(spark):
    every_pair = [(a, b) for a in range(40) for b in range(a)]
    # 100 and 101 meet at 103, whose lowest neighbour is 100 alone
    edges = spark.createDataFrame(every_pair + [(103, 100), (103, 101), (101, 104), (200, 200), (None, 300), (None, None)], "src bigint, dst bigint")
    store = fresh_store(spark, "cc")
    found = {r.id: r.component for r in connected_components(edges, store=store).collect()}
    assert found == dict.fromkeys(range(40), 0) | dict.fromkeys((100, 101, 103, 104), 100) | {200: 200, 300: 300, None: None}
    assert [tuple(r) for r in store.load(0).collect()] == [(101, 100)]
