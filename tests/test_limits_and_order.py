"""Long graphs, first rounds, odd fields and stated row orders."""

import pytest
from graphlens.plans import places
from graphlens.sources.edge_list import load_edge_list


def test_further_fields_may_hold_any_character(spark):
    lines = spark.createDataFrame([("1 2 \r\r",), ("3\t4\ta b",), ("5 x",)], "line string")
    loaded = load_edge_list(lines)
    edges = loaded[0] if isinstance(loaded, tuple) else loaded.edges
    assert sorted((r.src, r.dst) for r in edges.collect()) == [(1, 2), (3, 4)]


def test_metros_come_largest_first(spark, data_root):
    positions = [r.position for r in places.metros_by_population(spark, f"{data_root}/sf0.01").collect()]
    assert positions == list(range(1, len(positions) + 1))
