"""Plan shapes: one scan for airport traffic, pruned and pushed-down scans,
no Python in the analyses, partial aggregation before every shuffle."""

from __future__ import annotations

import os
import re

import pytest

from punctual.plans import analyses as A
from punctual.sources.tables import read_flights


def plan(df) -> str:
    """The formatted physical plan, as `df.explain("formatted")` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def flights(spark, data_root):
    return read_flights(spark, os.path.join(data_root, "sf0.001"))


def test_airport_traffic_scans_once(flights):
    p = plan(A.airport_traffic(flights))
    assert len(re.findall(r"^\(\d+\) Scan parquet", p, re.M)) == 1
    assert "ReadSchema: struct<origin:string,dest:string>" in p
    assert "partial_count" in p


def test_filters_reach_the_scan(flights):
    p = plan(A.carriers_by_route(flights))
    assert "PushedFilters: [IsNotNull(cancelled), IsNotNull(diverted), EqualTo(cancelled,0.0)" in p
    assert "In(origin" in p and "In(dest" in p


@pytest.mark.parametrize("name", [
    "airport_traffic", "carrier_arrival_delay", "weekday_arrival_delay", "carriers_by_origin",
    "destinations_by_origin", "carriers_by_route", "top_carriers_by_route", "flights_null_profile",
])
def test_analyses_stay_on_the_jvm(flights, name):
    p = plan(getattr(A, name)(flights))
    assert "Python" not in p and "ArrowEval" not in p and "BatchEval" not in p


def test_top_k_plans_take_ordered(flights):
    assert "TakeOrderedAndProject" in plan(A.top_airports(flights, 10))


def test_month_read_prunes_partitions(spark, flights, tmp_path):
    from punctual.sinks.partitioned import read_by_month, write_by_month

    out = str(tmp_path / "monthly")
    write_by_month(flights, out)
    p = plan(read_by_month(spark, out, "2007-03-01"))
    assert "PartitionFilters: [isnotnull(month" in p and "2007-03-01" in p


def test_global_index_matches_sorted_enumeration(spark):
    from pyspark.sql import functions as F

    from punctual.operators.indexing import with_global_index

    # Made-up keys spread over many partitions, shuffled.
    keys = [f"k{(i * 7919) % 5003:05d}" for i in range(5003)]
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(13)
    got = with_global_index(df, [F.col("key")], "ix", partitions=11).collect()
    assert sorted((r.ix, r.key) for r in got) == list(enumerate(sorted(keys)))


def test_validation_splits_each_line_once(spark, data_root, tmp_path):
    from punctual.sources import raw as R

    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "ontime_lines.parquet"))
    _, valid = R.validated_ingest(lines, str(tmp_path / "q"))
    filters = [line for line in plan(valid).split("\n") if line.startswith(("Condition", "DataFilters"))]
    assert filters and not any("regexp_extract_all" in line for line in filters)
