"""Iterative jobs over the tables, checked against plain-Python versions."""

from __future__ import annotations

import math
import os

import pytest

from graphlens.plans import coauthor, flights, places, social
from tests import bruteforce as bf
from tests.compare import duck

FOLDERS = ["odd", "sf0.001"]


def social_edges(con):
    return [tuple(r) for r in con.execute("SELECT src, dst FROM social_edge").fetchall()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_social_iterative_jobs(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    edges = social_edges(duck(d))
    vertices = bf.vertices_of(edges)
    ranks = {r.id: r.rank for r in social.page_rank_ranks(spark, d).collect()}
    want = bf.page_rank(edges, vertices)
    assert set(ranks) == set(want)
    assert all(math.isclose(ranks[v], want[v], rel_tol=1e-9, abs_tol=1e-12) for v in vertices)
    labels = {r.id: r.label for r in social.label_communities(spark, d).collect()}
    assert labels == bf.label_propagation(edges, vertices, 50)
    comps = {r.id: r.component for r in social.components(spark, d).collect()}
    assert comps == bf.components(edges, vertices)
    paths = {r.id: (r.distance, r.path) for r in social.hop_paths(spark, d).collect()}
    assert paths == bf.shortest_paths(edges, vertices, 0)
    norm = social.page_rank_normalized(spark, d).collect()
    assert math.isclose(sum(r.rank for r in norm), len(vertices), rel_tol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_flight_paths_and_hops(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    con = duck(d)
    vertices = [r.id for r in flights.flight_graph(spark, d).vertices.collect()]
    rows = [tuple(r) for r in con.execute(
        "SELECT src, dst, minutes FROM flight WHERE minutes IS NOT NULL AND minutes >= 0").fetchall()]
    got = {r.id: (r.distance, r.path) for r in flights.route_paths(spark, d).collect()}
    assert got == bf.shortest_paths(rows, vertices, 1, weight=True)
    all_rows = [tuple(r) for r in con.execute("SELECT src, dst FROM flight").fetchall()]
    hops = {r.id: r.hops for r in flights.hops_from_hub(spark, d).collect()}
    want = bf.shortest_paths(all_rows, vertices, 1)
    assert hops == {v: (None if math.isinf(dp[0]) else int(dp[0])) for v, dp in want.items()}
    ranks = {r.id: r.rank for r in flights.ranks(spark, d).collect()}
    pr = bf.page_rank(all_rows, vertices)
    assert all(math.isclose(ranks[v], pr[v], rel_tol=1e-9, abs_tol=1e-12) for v in vertices)


@pytest.mark.parametrize("folder", FOLDERS)
def test_coauthor_iterative_jobs(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    edges = [(r.src, r.dst) for r in coauthor.edges(spark, d).collect()]
    vertices = bf.vertices_of(edges)
    labels = {r.id: r.label for r in coauthor.label_communities(spark, d).collect()}
    assert labels == bf.label_propagation(edges, vertices, 50)
    comps = {r.id: r.component for r in coauthor.components(spark, d).collect()}
    assert comps == bf.components(edges, vertices)
    paths = {r.id: (r.distance, r.path) for r in coauthor.hop_paths(spark, d).collect()}
    assert paths == bf.shortest_paths(edges, vertices, 0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_place_iterative_jobs(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    g = places.place_graph(spark, d).graph
    edges = [(r.src, r.dst) for r in g.edges.collect()]
    vertices = sorted(r.id for r in g.vertices.collect())
    labels = {r.id: r.label for r in places.label_communities(spark, d).collect()}
    assert labels == bf.label_propagation(edges, vertices, 50)
    paths = {r.id: (r.distance, r.path) for r in places.hop_paths(spark, d).collect()}
    assert all(p == (float("inf"), []) for p in paths.values())
    pr = bf.page_rank(edges, vertices)
    top = sorted(vertices, key=lambda v: (-pr[v], v))[:10]
    got = places.page_rank_top(spark, d).collect()
    assert [r.id for r in got] == top
