"""Reruns, later deliveries, busy keys, loaded files and jobs with one right answer on small inputs."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from graphlens.operators.iteration import PartitionedArcs, RoundStore
from graphlens.plans import flights, places
from graphlens.session import run_dir
from graphlens.sources.csv_files import read_commented_csv
from graphlens.sources.places import load_vertices


def local(path):
    return path.replace("file:", "")


def test_a_second_run_leaves_the_first_result_readable(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    first = places.graph_build(spark, d)
    n = places.graph_build(spark, d).count()
    assert first.count() == n


def test_a_finished_result_is_not_computed_again(spark):
    store = RoundStore(spark, run_dir(spark, "once"))
    calls = []

    def compute():
        calls.append(1)
        return spark.range(3)

    assert store.result(compute).count() == store.result(compute).count() == 3
    assert len(calls) == 1


def test_vertices_of_earlier_deliveries_stay(spark, data_root):
    target = run_dir(spark, "merge_target")
    small = places.vertex_merge(spark, os.path.join(data_root, "sf0.001"), target).select("id")
    large = places.vertex_merge(spark, os.path.join(data_root, "sf0.01"), target)
    again = places.vertex_merge(spark, os.path.join(data_root, "sf0.001"), target)
    assert small.join(large, "id", "left_anti").isEmpty()
    assert large.count() == again.count() > small.count()


def test_a_busy_key_is_dealt_out_in_proportion(spark):
    n = 9000
    edges = spark.range(n).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("src"), F.lit(7).cast("long").alias("dst"))
    path = run_dir(spark, "busy") + "/edges"
    edges.write.parquet(path)
    arcs = PartitionedArcs(spark.read.parquet(path))
    sizes = [r["count"] for r in arcs.df.where("src = 0").groupBy("_salt").count().collect()]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(sizes) == n // 3
    assert max(sizes) <= 1.2 * n / partitions
    assert arcs.join(edges.select("src").distinct()).count() == n
    arcs.unpersist()


def test_bad_keys_fail_a_count(spark):
    table = spark.createDataFrame([(1, "a"), (-5, "b")], "k bigint, name string")
    with pytest.raises(Exception, match="lies outside"):
        load_vertices(table, "k", "metro").count()


# The files below are made up for the test.
def test_commented_files(spark, tmp_path):
    f = tmp_path / "a.csv"
    f.write_bytes(b'#id,name,n\r\n1, padded ,5\r\n# a comment\r\n2,"",\r\n3,,7\r\n4,"say ""hi"",\r\n#no comment\n",8\r\n')
    df = read_commented_csv(spark, str(f), "id bigint, name string, n bigint")
    assert [tuple(r) for r in df.orderBy("id").collect()] == [
        (1, " padded ", 5), (2, "", None), (3, None, 7), (4, 'say "hi",\r\n#no comment\n', 8)]
    assert df.count() == 4


@pytest.mark.parametrize("line", ["x1,a,5", "1,a", "1,a,5,6", "1,a,5.5", "1,a,99999999999999999999"])
def test_bad_records_fail_a_count(spark, tmp_path, line):
    f = tmp_path / "bad.csv"
    f.write_text(f"#id,name,n\r\n7,b,1\r\n{line}\r\n", newline="")
    with pytest.raises(Exception):
        read_commented_csv(spark, str(f), "id bigint, name string, n bigint").count()


def test_earliest_arrivals(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    start = datetime(2026, 1, 1)
    best = {1: start}
    rows = [r for r in spark.read.parquet(f"{d}/flight.parquet").collect() if r.minutes is not None and r.minutes >= 0]
    changed = True
    while changed:
        changed = False
        for r in rows:
            lands = r.dep_ts + timedelta(minutes=r.minutes)
            if r.src in best and r.dep_ts >= best[r.src] and lands < best.get(r.dst, datetime.max):
                best[r.dst], changed = lands, True
    got = {r.id: r.arrival for r in flights.earliest_arrivals(spark, d).collect()}
    assert {k: v for k, v in got.items() if v is not None} == best
