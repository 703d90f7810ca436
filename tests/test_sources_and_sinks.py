"""Parsing, id checks, graph assembly, numbering and upserts on small built inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from graphlens.graph import Graph
from graphlens.session import run_dir
from graphlens.sources.edge_list import load_edge_list, scan_text_lines
from graphlens.sources.places import load_links, load_vertices
from graphlens.sources.sinks import upsert, viewer_edges

# Made-up edge-list lines covering every kind of junk the parser must survive.
LINES = [
    "# a header comment",
    "1\t2",
    "1 2\r",
    "  3\t\t4  ",
    "5 6 7",
    "",
    "   \t",
    "\r",
    " # not a comment: leading blank",
    "8",
    "9,10",
    "x 11",
    "12 y",
    "99999999999999999999 1",
    "-4 0",
    "+5 6",
    "7 7",
    "1 2\r\r",
]


def test_edge_list_kinds_and_edges(spark):
    lines = spark.createDataFrame([(x,) for x in LINES], "line string")
    load = load_edge_list(lines)
    assert sorted(map(tuple, load.edges.collect())) == sorted(
        [(1, 2), (1, 2), (3, 4), (5, 6), (-4, 0), (7, 7)])
    counts = {r.kind: r.n_lines for r in load.counts.collect()}
    assert counts == {"comment": 1, "valid": 6, "blank": 3, "invalid": 8}
    assert sorted(r.id for r in load.vertices.collect()) == [-4, 0, 1, 2, 3, 4, 5, 6, 7]
    assert " # not a comment: leading blank" in {r.line for r in load.quarantine.collect()}
    scanned = [r.line for r in scan_text_lines(lines).collect()]
    assert len(scanned) == len(LINES) - 1 and "1 2\r" in scanned


def test_keys_outside_their_span_fail_the_job(spark):
    t = spark.createDataFrame([(1, "a"), (10**12, "b")], "k bigint, name string")
    with pytest.raises(Exception, match="outside"):
        load_vertices(t, "k", "country").collect()


def test_links_quarantine_null_ends(spark):
    t = spark.createDataFrame([(1, 2), (None, 3), (4, None), (1, 2)], "m bigint, c bigint")
    links = load_links(t, "links", "m", "metro", "c", "country")
    assert sorted(map(tuple, links.edges.collect())) == [(1, 10**12 + 2, 1), (1, 10**12 + 2, 1)]
    assert links.quarantine.count() == 2


def test_build_keeps_smallest_record_and_adds_unknown_ends(spark):
    v = spark.createDataFrame([(1, "b"), (1, None), (2, "a"), (2, "c")], "id bigint, name string")
    e = spark.createDataFrame([(1, 2), (2, 9)], "src bigint, dst bigint")
    g = Graph.build(v, e)
    assert sorted(map(tuple, g.vertices.collect())) == [(1, None), (2, "a"), (9, None)]


def test_route_numbering_keeps_parallel_edges_apart(spark):
    rows = [(1, 2, i) for i in range(100)] + [(11, 1, 0), (1, 11, 0), (1, 11, 1)]
    df = spark.createDataFrame(rows, "src bigint, dst bigint, t bigint")
    ids = [r.edge_id for r in viewer_edges(df, [F.col("t")]).collect()]
    assert len(ids) == len(set(ids)) == len(rows)
    assert {"1-2-1", "1-2-100", "11-1-1", "1-11-2"} <= set(ids)


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    path = run_dir(spark, "upsert") + "/target"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    upsert(first, path)
    second = spark.createDataFrame([(2, "B"), (3, "c")], "id bigint, v string")
    once = sorted(map(tuple, upsert(second, path).collect()))
    twice = sorted(map(tuple, upsert(second, path).collect()))
    assert once == twice == [(1, "a"), (2, "B"), (3, "c")]
