"""Reports, keyed tables, compact CSV and month-partitioned Parquet: exact
round trips, including text made up to be awkward."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from punctual.plans import publish as P
from punctual.schema import FLIGHT_SCHEMA
from punctual.sinks.compact import read_compact, write_compact
from punctual.sinks.partitioned import read_by_month, write_by_month

from conftest import assert_same_rows
from golden import GOLDEN_ROWS, golden_flights

# Made-up rows with awkward text: spaces, commas, quotes, lower case,
# leading zeros and null codes.
AWKWARD = [
    (dt.date(2008, 2, 1), " AA ", "0101", "a,b", 'say "hi"', 5, -1.5, 6, 2.25, 0.0, 0.0),
    (dt.date(2008, 2, 29), "aa", "  7 ", "ORD", "ORD", 2400, 0.0, 1, 1e-3, 0.0, None),
    (None, None, None, None, None, None, None, None, None, None, None),
]


def test_report_is_one_sorted_file_and_refuses_to_overwrite(spark, tmp_dir):
    flights = golden_flights(spark)
    out = os.path.join(tmp_dir, "report")
    got = P.airport_traffic_report(flights, out)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(out, files[0])) as fh:
        assert fh.readline().strip() == "airport,flights"
    assert [tuple(r) for r in got.collect()][:3] == [("LAX", 6), ("CMI", 4), ("SFO", 4)]
    with pytest.raises(Exception):
        P.airport_traffic_report(flights, out)


def test_report_keeps_spaces_and_doubles(spark, tmp_dir):
    flights = spark.createDataFrame(AWKWARD, FLIGHT_SCHEMA)
    got = P.airport_traffic_report(flights, os.path.join(tmp_dir, "r1")).collect()
    assert ("a,b", 1) in [tuple(r) for r in got] and ('say "hi"', 1) in [tuple(r) for r in got]
    delays = P.carrier_delay_report(flights, os.path.join(tmp_dir, "r2")).collect()
    assert dict((r.carrier, r.avg_delay) for r in delays)[" AA "] == 2.25


def test_weekday_report_prints(spark, tmp_dir, capsys):
    P.weekday_delay_report(golden_flights(spark), os.path.join(tmp_dir, "w"))
    assert "WEDNESDAY" in capsys.readouterr().out


def test_keyed_table_replaces_whole_table_and_keeps_ties(spark, tmp_dir):
    table = os.path.join(tmp_dir, "keyed")
    flights = golden_flights(spark)
    got = P.keyed_carriers_by_route(flights, table).collect()
    assert ("CMI", "ORD", "MQ", 0.0) in [tuple(r) for r in got] and len(got) == 7
    only_lax = flights.where(F.col("origin") == "LAX")
    again = P.keyed_carriers_by_route(only_lax, table).collect()
    assert {r.origin for r in again} == {"LAX"}
    assert not any(f.startswith("origin=CMI") for f in os.listdir(table))


def test_lookup_reads_one_partition(spark, tmp_dir):
    table = os.path.join(tmp_dir, "by_origin")
    P.keyed_carriers_by_origin(golden_flights(spark), table)
    best = P.lookup_carriers_by_origin(spark, table, "LAX", k=2)
    assert [tuple(r) for r in best.collect()] == [(1, "LAX", "WN", -2.0), (2, "LAX", "AA", 8.0)]
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(origin" in plan and "LAX" in plan
    assert P.lookup_carriers_by_origin(spark, table, "XXX").count() == 0


def test_compact_round_trip(spark, tmp_dir):
    flights = spark.createDataFrame(GOLDEN_ROWS + AWKWARD + AWKWARD[:1], FLIGHT_SCHEMA)
    out = os.path.join(tmp_dir, "compact")
    write_compact(flights, out)
    write_compact(flights, out)
    assert_same_rows(read_compact(spark, out).collect(), flights.collect())


def test_partitioned_write_round_trip_and_month_read(spark, tmp_dir):
    flights = spark.createDataFrame(GOLDEN_ROWS + AWKWARD, FLIGHT_SCHEMA)
    out = os.path.join(tmp_dir, "monthly")
    write_by_month(flights, out)
    back = read_by_month(spark, out)
    assert_same_rows([tuple(r)[:11] for r in back.collect()], flights.collect())
    feb = read_by_month(spark, out, "2008-02-01").collect()
    assert sorted(r.flight_num for r in feb) == ["  7 ", "0101"]
    assert all(r.month == dt.date(2008, 2, 1) for r in feb)


def test_line_breaks_in_text_survive_compact_csv(spark, tmp_dir):
    from punctual.schema import FLIGHT_SCHEMA
    from punctual.sinks.compact import read_compact, write_compact

    texts = ["1\n2", "1\r2", "1\r\n2", "plain"]
    rows = [(None, "AA", text, "ATL", "ORD", 1, 1.0, 2, 2.0, 0.0, 0.0) for text in texts]
    write_compact(spark.createDataFrame(rows, FLIGHT_SCHEMA), f"{tmp_dir}/compact")
    assert sorted(r.flight_num for r in read_compact(spark, f"{tmp_dir}/compact").collect()) == sorted(texts)


def test_months_from_many_tasks_have_few_files(spark, tmp_dir):
    import datetime
    import glob

    from punctual.schema import FLIGHT_SCHEMA
    from punctual.sinks.partitioned import write_by_month

    rows = [(datetime.date(2008, 1 + i % 6, 1), "AA", str(i), "ATL", "ORD", 1, 1.0, 2, 2.0, 0.0, 0.0) for i in range(400)]
    write_by_month(spark.createDataFrame(rows, FLIGHT_SCHEMA).repartition(40), f"{tmp_dir}/months")
    assert len(glob.glob(f"{tmp_dir}/months/*/*.parquet")) <= 12
