"""Components, forests, trusses, panels, patterns and timetables against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from graphlens.graph import Graph
from graphlens.operators.patterns import find_pattern
from graphlens.operators.reach import reach as reach_counts
from graphlens.plans import coauthor, flights, places, social
from tests.compare import duck, rows_of

FOLDERS = ["odd", "sf0.001"]
HOUR = dt.timedelta(hours=1)


def flight_edges(d):
    return [tuple(r) for r in duck(d).execute("SELECT src, dst, minutes FROM flight").fetchall()]


def reach(out, start):
    seen, todo = {start}, [start]
    while todo:
        for w in out[todo.pop()]:
            if w not in seen:
                seen.add(w)
                todo.append(w)
    return seen


def strong_groups(edges, vertices):
    out = defaultdict(set)
    for s, t in edges:
        out[s].add(t)
    to = {v: reach(out, v) for v in vertices}
    return {v: min(w for w in to[v] if v in to[w]) for v in vertices}


def forest(edges):
    """Kruskal's rule over links ranked by weight and ends."""
    parent, chosen = {}, []

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for w, a, b in sorted({(w, min(s, t), max(s, t)) for s, t, w in edges if s != t}):
        if find(a) != find(b):
            parent[find(a)] = find(b)
            chosen.append((a, b, w))
    return sorted(chosen)


def trusses(edges):
    left = {(min(e), max(e)) for e in edges if e[0] != e[1]}
    found, k = {}, 2
    while left:
        near = defaultdict(set)
        for a, b in left:
            near[a].add(b)
            near[b].add(a)
        weak = {(a, b) for a, b in left if len(near[a] & near[b]) < k - 1}
        found |= dict.fromkeys(weak, k)
        left -= weak
        k += not weak
    return found


def loads(edges, vertices, sources):
    out = defaultdict(set)
    for s, t in edges:
        if s != t:
            out[s].add(t)
    total = dict.fromkeys(vertices, 0.0)
    for s in set(sources) & set(vertices):
        level, paths, order, todo = {s: 0}, Counter({s: 1}), [], deque([s])
        while todo:
            v = todo.popleft()
            order.append(v)
            for w in out[v]:
                if w not in level:
                    level[w] = level[v] + 1
                    todo.append(w)
                if level[w] == level[v] + 1:
                    paths[w] += paths[v]
        through = Counter()
        for v in reversed(order):
            through[v] = sum(paths[v] / paths[w] * (1 + through[w]) for w in out[v] if level[w] == level[v] + 1)
            total[v] += through[v] if v != s else 0
    return total


@pytest.fixture(scope="module")
def small(spark):
    """A random multigraph with long chains, a ring, loops and repeats."""
    draw = random.Random(7)
    edges = [(draw.randrange(25), draw.randrange(25), draw.randrange(6)) for _ in range(45)]
    edges += [(i, i + 1, 2) for i in range(100, 112)] + [(i, 200 + (i + 1) % 12, 1) for i in range(200, 212)] + [(300, 300, 0), *[(0, 1, 3)] * 3]
    edges += [(a, b, 1) for a in range(400, 406) for b in range(a) if b >= 400] + [(405, 406, 1), (404, 406, 9)]
    return edges, spark.createDataFrame(edges, "src long, dst long, minutes long")


def check_panel(pairs, panel):
    near = defaultdict(set)
    for s, t in pairs:
        near[s].add(t)
        near[t].add(s)
    members = set(panel)
    assert len(panel) == len(members)
    for v in near:
        assert (v in members) == (not members & (near[v] - {v}))


@pytest.mark.parametrize("folder", FOLDERS)
def test_flight_network(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    edges, vertices = flight_edges(d), [r.id for r in flights.flight_graph(spark, d).vertices.collect()]
    pairs = [(s, t) for s, t, _ in edges]
    assert dict(map(tuple, flights.return_groups(spark, d).collect())) == strong_groups(pairs, vertices)
    assert sorted(map(tuple, flights.lightest_network(spark, d).collect())) == forest([e for e in edges if e[2] is not None and e[2] >= 0])
    assert {r.id: r.load for r in flights.transfer_load(spark, d).collect()} == pytest.approx(loads(pairs, vertices, [1, 2, 3]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_trusses_and_panel(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = duck(d).execute("SELECT src, dst FROM social_edge").fetchall()
    assert {(r.a, r.b): r.truss for r in social.truss_depths(spark, d).collect()} == trusses(rows)
    check_panel([tuple(r) for r in coauthor.edges(spark, d).select("src", "dst").collect()],
                [r.id for r in coauthor.independent_panel(spark, d).collect()])


def usable(d, table):
    rows = duck(d).execute(f"SELECT DISTINCT src, dst, flight_no, dep_ts, minutes FROM {table} WHERE minutes >= 0").fetchall()
    return [r for r in rows if r[4] < 4 * 10**9 and r[3] + dt.timedelta(minutes=r[4]) < dt.datetime.max]


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_flight_has_an_aircraft(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    moves = defaultdict(Counter)
    for src, dst, _, leaves, minutes in usable(d, "flight"):
        moves[src][leaves] += 1
        moves[dst][leaves + dt.timedelta(minutes=minutes)] -= 1
    want = {}
    for v in (r.id for r in flights.flight_graph(spark, d).vertices.collect()):
        gone = most = 0
        for _, n in sorted(moves[v].items()):
            gone += n
            most = max(most, gone)
        want[v] = (most, most - gone)
    assert {r.id: (r.at_start, r.at_end) for r in flights.aircraft_needed(spark, d).collect()} == want


def check_onward(got, rows, hours=6):
    leaving = defaultdict(list)
    for r in rows:
        leaving[r[0]].append((r[3], r[1], r[2], r))
    want = Counter()
    for r in rows:
        lands = r[3] + dt.timedelta(minutes=r[4])
        after = min((x for x in leaving[r[1]] if lands <= x[0] <= lands + hours * HOUR and x[3] != r), default=None)
        want[(*r, *((after[1], after[2], after[0]) if after else (None,) * 3))] += 1
    assert Counter(map(tuple, got)) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_metros_on_two_continents(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    g = places.place_graph(spark, d).graph
    out = defaultdict(set)
    for r in g.edges.collect():
        out[r.src].add(r.dst)
    kind = {r.id: r.kind for r in g.vertices.collect()}
    want = {(m, c1, c2, k1, k2) for m in kind if kind[m] == "metro" for c1 in out[m] for c2 in out[m] - {c1}
            for k1 in out[c1] for k2 in out[c2] - {k1}}
    got = [tuple(r) for r in places.pattern_search(spark, d).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_patterns_with_circles_and_any_kind(spark):
    draw = random.Random(2)
    kind = {i: draw.choice("pq") for i in range(12)}
    edges = [(draw.randrange(12), draw.randrange(12)) for _ in range(60)]
    g = Graph(spark.createDataFrame(list(kind.items()), "id long, kind string"), spark.createDataFrame(edges, "src long, dst long"))
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")]
    have = set(edges)
    want = {(a, b, c, e) for a, b in have for c in kind for e in kind
            if len({a, b, c, e}) == 4 and {(b, c), (c, a), (c, e)} <= have and kind[a] == "p"}
    for order in (links, links[::-1], [links[3], *links[:3]]):
        found = find_pattern(g, {"a": "p", "b": None, "c": None, "d": None}, order)
        assert rows_of(found) == Counter(want)
    assert find_pattern(g, {"a": "q"}, []).count() == sum(k == "q" for k in kind.values())
    with pytest.raises(ValueError, match="connect all"):
        find_pattern(g, {"a": None, "b": None, "c": None}, [("a", "b")])


WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@pytest.mark.parametrize("folder", FOLDERS)
def test_tidied_names_and_unchanged_links(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    blank = str.maketrans(dict.fromkeys(WHITE_SPACE, " "))
    stored = places.place_graph(spark, d).graph
    want = Counter((r.id, r.kind, " ".join(x for x in (r.name or "").translate(blank).split(" ") if x) or None, r.population) for r in stored.vertices.collect())
    got = places.clean_names(spark, d)
    assert rows_of(got) == want
    written = os.path.dirname(got.inputFiles()[0]).removesuffix("/vertices") + "/edges"
    assert rows_of(spark.read.parquet(written)) == rows_of(stored.edges)


def test_vertex_ids_cannot_be_changed(spark):
    ids = spark.createDataFrame([(1, "　a \tb\x1f\x85")], "id long, name string")
    with pytest.raises(ValueError, match="ids"):
        Graph(ids, ids).map_vertices({"id": F.lit(2)})


def users_within(pairs, max_steps):
    """Exact number of vertices within each number of steps of each vertex."""
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    bit = {v: 1 << i for i, v in enumerate(near)}  # sets of vertices as whole numbers
    found, seen = {}, bit
    for k in range(1, max_steps + 1):
        wider = {}
        for v, others in near.items():
            wider[v] = seen[v]
            for w in others:
                wider[v] |= seen[w]
        seen = wider
        found |= {(v, k): s.bit_count() for v, s in seen.items()}
    return found


def assert_close_and_rising(df, exact):
    rows = rows_of(df)
    estimate = {(i, k): e for i, k, e in rows}
    assert len(rows) == len(exact) and estimate.keys() == exact.keys()
    assert all(abs(estimate[x] - n) <= 0.1 * n for x, n in exact.items())
    assert all(e >= estimate.get((i, k - 1), 1) for (i, k), e in estimate.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_social_reach(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    pairs = duck(d).execute("SELECT src, dst FROM social_edge").fetchall()
    assert_close_and_rising(social.reach_by_steps(spark, d), users_within(pairs, 4))


def test_reach_of_a_hub_a_chain_and_a_loner(spark):
    pairs = [(0, i) for i in range(1, 20_001)] + [(i, i + 1) for i in range(30_000, 30_010)] + [(50_000, 50_000), (1, 0), (0, 1)]
    df = reach_counts(spark.createDataFrame(pairs, "src long, dst long"), 2)
    leaves = {(i, k): 2 if k == 1 else 20_001 for i in range(1, 20_001) for k in (1, 2)}
    others = users_within(pairs[20_000:20_011], 2)
    assert_close_and_rising(df, leaves | {(0, 1): 20_001, (0, 2): 20_001} | others)
    assert reach_counts(spark.createDataFrame([], "src long, dst long"), 2).count() == 0
