"""Every job that has a reference SQL statement returns exactly its rows."""

import os

import pytest

from graphlens.plans import coauthor, flights, places, social
from tests.compare import duck, rows_of, sql_rows

CASES = {
    "social_graph_size": (social.graph_size, social.GRAPH_SIZE_SQL),
    "social_out_degrees": (social.out_degrees, social.OUT_DEGREES_SQL),
    "social_in_degrees": (social.in_degrees, social.IN_DEGREES_SQL),
    "social_degrees": (social.degrees, social.DEGREES_SQL),
    "social_max_degree_vertex": (social.max_degree_vertex, social.MAX_DEGREE_VERTEX_SQL),
    "social_min_degree_vertex": (social.min_degree_vertex, social.MIN_DEGREE_VERTEX_SQL),
    "social_count_low_degree": (social.count_low_degree, social.COUNT_LOW_DEGREE_SQL),
    "social_degree_histogram": (social.degree_histogram, social.DEGREE_HISTOGRAM_SQL),
    "social_degree_distribution": (social.degree_distribution, social.DEGREE_DISTRIBUTION_SQL),
    "social_degree_bins": (social.degree_bins, social.DEGREE_BINS_SQL),
    "social_out_neighbors": (social.out_neighbors, social.OUT_NEIGHBORS_SQL),
    "social_in_neighbors": (social.in_neighbors, social.IN_NEIGHBORS_SQL),
    "social_neighbor_label_votes": (social.label_votes, social.NEIGHBOR_LABEL_VOTES_SQL),
    "social_viewer_export": (social.viewer_export, social.VIEWER_EXPORT_SQL),
    "social_triangle_count": (social.triangle_count, social.TRIANGLE_COUNT_SQL),
    "social_approx_triangle_total": (social.approx_triangle_total, social.APPROX_TRIANGLE_TOTAL_SQL),
    "social_clustering_coefficients": (social.clustering_coefficients, social.CLUSTERING_COEFFICIENTS_SQL),
    "social_average_clustering": (social.average_clustering, social.AVERAGE_CLUSTERING_SQL),
    "social_triangles_with_degree": (social.triangles_with_degree, social.TRIANGLES_WITH_DEGREE_SQL),
    "coauthor_edge_list_load": (coauthor.edge_list_load, coauthor.EDGE_LIST_LOAD_SQL),
    "coauthor_scan_lines": (coauthor.scan_lines, coauthor.SCAN_LINES_SQL),
    "coauthor_degree_report": (coauthor.degree_report, coauthor.DEGREE_REPORT_SQL),
    "coauthor_degree_distribution": (coauthor.degree_distribution, coauthor.DEGREE_DISTRIBUTION_SQL),
    "coauthor_degree_bins": (coauthor.degree_bins, coauthor.DEGREE_BINS_SQL),
    "coauthor_viewer_export": (coauthor.viewer_export, coauthor.VIEWER_EXPORT_SQL),
    "coauthor_clustering_report": (coauthor.clustering_report, coauthor.CLUSTERING_REPORT_SQL),
    "flight_graph_build": (flights.graph_build, flights.GRAPH_BUILD_SQL),
    "flight_triplets": (flights.triplets, flights.TRIPLETS_SQL),
    "flight_triplet_report": (flights.triplet_report, flights.TRIPLET_REPORT_SQL),
    "airport_name_city": (flights.name_city, flights.NAME_CITY_SQL),
    "airport_info_attach": (flights.info_attach, flights.INFO_ATTACH_SQL),
    "airport_info_default": (flights.info_default, flights.INFO_DEFAULT_SQL),
    "airport_record": (flights.airport_record, flights.AIRPORT_RECORD_SQL),
    "airport_city_sentence": (flights.city_sentence, flights.CITY_SENTENCE_SQL),
    "airport_city_sentence_all": (flights.city_sentence_all, flights.CITY_SENTENCE_ALL_SQL),
    "airport_name_restore": (flights.name_restore, flights.NAME_RESTORE_SQL),
    "short_flight_subgraph": (flights.short_flight_subgraph, flights.SHORT_FLIGHT_SUBGRAPH_SQL),
    "bidirect_flights": (flights.bidirect_flights, flights.BIDIRECT_FLIGHTS_SQL),
    "flight_edge_export": (flights.edge_export, flights.EDGE_EXPORT_SQL),
    "route_flight_counts": (flights.route_counts, flights.ROUTE_COUNTS_SQL),
    "flight_dangling_airports": (flights.dangling_airports, flights.DANGLING_AIRPORTS_SQL),
    "airport_duplicate_ids": (flights.duplicate_ids, flights.DUPLICATE_IDS_SQL),
    "place_graph_build": (places.graph_build, places.GRAPH_BUILD_SQL),
    "country_degree_histogram": (places.country_degree_histogram, places.COUNTRY_DEGREE_HISTOGRAM_SQL),
    "country_degree_distribution": (places.country_degree_distribution, places.COUNTRY_DEGREE_DISTRIBUTION_SQL),
    "place_components_report": (places.components_report, places.COMPONENTS_REPORT_SQL),
    "place_clustering_report": (places.clustering_report, places.CLUSTERING_REPORT_SQL),
    "place_viewer_export": (places.viewer_export, places.VIEWER_EXPORT_SQL),
    "load_metro_links": (places.metro_links, places.METRO_LINKS_SQL),
    "place_vertex_lookup": (places.vertex_lookup, places.VERTEX_LOOKUP_SQL),
    "large_metros": (places.large_metros, places.LARGE_METROS_SQL),
    "count_vertices_by_kind": (places.count_vertices_by_kind, places.COUNT_VERTICES_BY_KIND_SQL),
    "metros_by_population": (places.metros_by_population, places.METROS_BY_POPULATION_SQL),
    "place_vertex_preview": (places.vertex_preview, places.VERTEX_PREVIEW_SQL),
    "continent_population": (places.continent_population, places.CONTINENT_POPULATION_SQL),
    "country_metro_counts": (places.country_metro_counts, places.COUNTRY_METRO_COUNTS_SQL),
    "place_vertex_merge": (places.vertex_merge, places.VERTEX_MERGE_SQL),
    "place_graph_validation": (places.graph_validation, places.GRAPH_VALIDATION_SQL),
}

# The small copy with extra nulls, repeats and repeated keys, and the smallest scale.
FOLDERS = ["odd", "sf0.001"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    table_dir = os.path.join(data_root, folder)
    job, sql = CASES[name]
    assert rows_of(job(spark, table_dir)) == sql_rows(duck(table_dir), sql)
