"""Plan shapes: no Cartesian products, no Python evaluation, pruned scans."""

from __future__ import annotations

import os

import pytest

from graphlens.operators import degrees as dg
from graphlens.plans import coauthor, flights, places, social

BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
          "FlatMapGroupsInPandas", "MapInPandas"]

JOBS = {
    "social_degree_distribution": social.degree_distribution,
    "social_degree_bins": social.degree_bins,
    "social_max_degree_vertex": social.max_degree_vertex,
    "social_triangles_with_degree": social.triangles_with_degree,
    "social_clustering": social.clustering_coefficients,
    "coauthor_degree_report": coauthor.degree_report,
    "flight_triplets": flights.triplets,
    "airport_record": flights.airport_record,
    "route_counts": flights.route_counts,
    "place_continent_population": places.continent_population,
    "place_country_metro_counts": places.country_metro_counts,
    "place_validation": places.graph_validation,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_or_python_nodes(spark, data_root, name):
    text = plan_text(JOBS[name](spark, os.path.join(data_root, "sf0.001")))
    for node in BANNED:
        assert node not in text, f"{name} plans a {node}"


def test_degree_scan_reads_only_the_end_columns(spark, data_root):
    flight = spark.read.parquet(os.path.join(data_root, "sf0.001", "flight.parquet"))
    text = plan_text(dg.degrees(flight))
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in text


def test_neighbor_filter_reaches_the_scan(spark, data_root):
    text = plan_text(social.out_neighbors(spark, os.path.join(data_root, "sf0.001"), 0))
    assert "PushedFilters: [IsNotNull(src), EqualTo(src,0)]" in text
