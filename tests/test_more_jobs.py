"""Jobs without reference SQL, checked against plain Python or their accuracy bounds."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pytest

from graphlens.plans import coauthor, flights, propagation, social
from tests import bruteforce as bf
from tests.compare import duck

FOLDERS = ["odd", "sf0.001"]


def social_rows(d):
    return [tuple(r) for r in duck(d).execute("SELECT src, dst FROM social_edge").fetchall()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_sketches_meet_their_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = social_rows(d)
    n = len(bf.vertices_of(rows))
    est = social.approx_vertex_count(spark, d).first().estimate
    assert abs(est - n) <= 0.02 * n
    degs = sorted(Counter(x for e in rows for x in e).values())
    got = {r.p: r.degree for r in social.degree_quantiles(spark, d).collect()}
    assert list(got) == [0.5, 0.9, 0.99, 0.999]
    assert [got[p] for p in got] == sorted(got.values())
    for p, value in got.items():
        target = math.ceil(p * n)
        ranks = [i + 1 for i, x in enumerate(degs) if x == value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
    fl = duck(d).execute("SELECT src, count(DISTINCT dst) FROM flight GROUP BY src").fetchall()
    exact = dict(fl)
    approx = {r.src: r.estimate for r in flights.approx_destinations(spark, d).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_component_and_community_summaries(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = social_rows(d)
    comp = bf.components(rows, bf.vertices_of(rows))
    sizes = Counter(comp.values())
    assert social.component_count(spark, d).first().n_components == len(sizes)
    assert sorted(r.component for r in social.component_ids(spark, d).collect()) == sorted(sizes)
    got = [(r.component, r.size) for r in social.component_sizes(spark, d).collect()]
    assert got == sorted(sizes.items(), key=lambda kv: (kv[1], kv[0]))
    largest = social.largest_component(spark, d).first()
    assert (largest.component, largest.size) == min(sizes.items(), key=lambda kv: (-kv[1], kv[0]))
    labels = bf.label_propagation(rows, bf.vertices_of(rows), 50)
    community = Counter(labels.values())
    got = [(r.label, r.size) for r in social.communities_by_size(spark, d).collect()]
    assert got == sorted(community.items(), key=lambda kv: (-kv[1], kv[0]))
    linked = {r.id: r.value for r in propagation.smallest_linked_id(spark, d).collect()}
    assert linked == comp


@pytest.mark.parametrize("folder", FOLDERS)
def test_coauthor_and_place_summaries(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    edges = [(r.src, r.dst) for r in coauthor.edges(spark, d).collect()]
    comp = Counter(bf.components(edges, bf.vertices_of(edges)).values())
    got = [(r.component, r.size) for r in coauthor.components_report(spark, d).collect()]
    assert got == sorted(comp.items(), key=lambda kv: (kv[1], kv[0]))
    largest = coauthor.largest_component(spark, d).first()
    assert (largest.component, largest.size) == min(comp.items(), key=lambda kv: (-kv[1], kv[0]))
    report = coauthor.degree_report(spark, d).first()
    assert report.n_edges == len(edges)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ascending_triangles_and_top_ranked(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = social_rows(d)
    vertices = bf.vertices_of(rows)
    asc = bf.triangle_counts([(s, t) for s, t in rows if s < t], vertices)
    got = {r.id: r.triangles for r in social.triangle_count_ascending(spark, d).collect()}
    assert got == asc
    full = bf.triangle_counts(rows, vertices)
    assert all(got[v] <= full[v] for v in vertices)
    pr = bf.page_rank(rows, vertices)
    top = [r.id for r in social.top_ranked_vertices(spark, d).collect()]
    assert top == sorted(vertices, key=lambda v: (-pr[v], v))[:10]


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_airports_with_city(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    con = duck(d)
    ranks = {r.id: r.rank for r in flights.ranks(spark, d).collect()}
    top = sorted(ranks, key=lambda v: (-ranks[v], v))[:10]
    side = dict(con.execute("""SELECT airport_id, city FROM (SELECT *, row_number() OVER (PARTITION BY airport_id
        ORDER BY city NULLS FIRST, code NULLS FIRST) rn FROM airport_info) WHERE rn = 1""").fetchall())
    names = {r.id: r.name for r in flights.flight_graph(spark, d).vertices.collect()}
    got = [(r.id, r.name, r.city) for r in flights.top_airports_with_city(spark, d).collect()]
    assert got == [(v, names[v], side.get(v)) for v in top]
