"""Trips, service periods, carried delay, cleaning and yearly reports, on
small tables made up for the tests and against brute force on the test data."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from punctual.plans.aircraft import delay_propagation_by_tail
from punctual.plans.cleaning import clean_flights, read_quarantine
from punctual.plans.routes import BEST_TWO_LEG_TOTALS_SQL, best_two_leg_trips, route_service_periods
from punctual.plans.yearly import YEARLY_RANKINGS_SQL, yearly_rankings, yearly_reports
from punctual.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from punctual.sources.archives import scan_archives
from punctual.sources.tables import read_flights

from archive_tree import build_tree
from conftest import assert_same_rows, duck
from golden import d, golden_flights


def flights_of(spark, rows):
    """Flights from (date, carrier, origin, dest, delay), completed ones."""
    full = [(d(day) if day else None, c, "1", o, e, 900, 0.0, 1000, delay, 0.0, 0.0) for day, c, o, e, delay in rows]
    return spark.createDataFrame(full, FLIGHT_SCHEMA)


def test_carried_delay(spark):
    day = [d("2008-12-31"), d("2009-01-01")]
    rows = [
        ("N1", day[0], 900, 5.0, 30.0, 0.0),
        ("N1", day[0], 900, None, 40.0, 0.0),  # the same departure, reported again
        ("N1", day[0], 1800, 25.0, -3.0, 0.0),
        ("N1", day[1], 600, 10.0, None, 0.0),
        ("N1", day[1], 700, 1.0, 1.0, None),  # unknown whether cancelled
        ("N1", day[1], 800, 7.0, 1.0, 0.0),
        ("N2", day[0], 900, 50.0, 50.0, 0.0),  # flies once
        (None, day[0], 900, 1.0, 1.0, 0.0),
        (None, day[0], 1000, 1.0, 1.0, 0.0),
    ]
    legs = spark.createDataFrame(
        rows + rows, "tail_num string, flight_date date, sched_dep_time int, dep_delay double, arr_delay double, cancelled double"
    )
    assert_same_rows(
        delay_propagation_by_tail(legs).collect(),
        [
            ("N1", day[0], 1800, day[0], 900, 40.0, 25.0, 25.0),
            ("N1", day[1], 600, day[0], 1800, -3.0, 10.0, 0.0),
            ("N1", day[1], 800, day[1], 600, None, 7.0, None),
        ],
    )


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_two_leg_trips_have_the_least_total(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    trips = best_two_leg_trips(read_flights(spark, data_dir)).collect()
    con = duck(data_dir)
    assert trips
    assert_same_rows([tuple(r)[:4] for r in trips], con.sql(BEST_TWO_LEG_TOTALS_SQL).fetchall())
    flown = {}
    for origin, dest, day, carrier, number, delay in con.sql(
        "SELECT origin, dest, flight_date, carrier, flight_num, arr_delay FROM flights WHERE cancelled = 0 AND diverted = 0"
    ).fetchall():
        flown.setdefault((origin, dest, day, carrier, number), set()).add(delay)
    for r in trips:
        first = flown[r.origin, r.stop, r.flight_date, r.first_carrier, r.first_flight_num]
        second = flown[r.stop, r.dest, r.flight_date + dt.timedelta(days=2), r.second_carrier, r.second_flight_num]
        assert r.total_delay in {a + b for a in first if a is not None for b in second if b is not None}


def test_two_leg_trips_meet_only_reduced_flights(spark, data_root):
    plan = best_two_leg_trips(read_flights(spark, os.path.join(data_root, "sf0.001")))._jdf.queryExecution().optimizedPlan()
    text = plan.toString()
    join = text.index("Join Inner")
    assert text[join:].count("Aggregate [") == 2


def test_service_runs_across_new_year_and_pauses(spark):
    rows = [("2007-11-03", "AA", "CMI", "ORD", 1.0), ("2007-12-30", "AA", "CMI", "ORD", 1.0),
            ("2007-12-30", "AA", "CMI", "ORD", 1.0), ("2008-01-01", "AA", "CMI", "ORD", None),
            ("2008-03-01", "AA", "CMI", "ORD", 1.0), ("2008-02-01", "AA", "ORD", "CMI", 1.0),
            ("2008-02-01", None, "CMI", "ORD", 1.0), (None, "AA", "CMI", "ORD", 1.0)]
    assert_same_rows(
        route_service_periods(flights_of(spark, rows)).collect(),
        [
            ("AA", "CMI", "ORD", d("2007-11-01"), d("2008-01-01"), 3, 4),
            ("AA", "CMI", "ORD", d("2008-03-01"), d("2008-03-01"), 1, 1),
            ("AA", "ORD", "CMI", d("2008-02-01"), d("2008-02-01"), 1, 1),
        ],
    )


def test_cleaning_keeps_what_it_rejects_and_is_stable(spark, tmp_dir):
    out = os.path.join(tmp_dir, "clean")
    rows = [("2008-01-01", " aa ", "cmi", "ORD", 1.0), ("2008-01-01", "AA", "CMI ", "ord", 1.0),
            ("2008-01-01", "AA", "CMI", "ORD", 2.0), ("2008-01-01", "  ", "CMI", "ORD", 1.0),
            ("2008-01-01", "  ", "CMI", "ORD", 1.0), (None, "ab", "", "ORD", 1.0), ("2008-01-01", "\tß", "é", "x", 0.0)]
    flights = flights_of(spark, rows)
    clean = clean_flights(flights, out).collect()
    assert sorted((r.carrier, r.origin, r.dest, r.arr_delay) for r in clean) == [
        ("\tß", "é", "X", 0.0), ("AA", "CMI", "ORD", 1.0), ("AA", "CMI", "ORD", 2.0)]
    rejected = sorted((r.reason, r.carrier, r.origin) for r in read_quarantine(spark, out).collect())
    assert rejected == [("no carrier", "  ", "CMI")] * 2 + [("no flight_date, no origin", "ab", "")]
    again = clean_flights(spark.createDataFrame(clean, FLIGHT_SCHEMA), out)
    assert_same_rows(again.collect(), clean)
    assert read_quarantine(spark, out).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cleaning_accounts_for_every_record(spark, data_root, tmp_dir, scale):
    flights = read_flights(spark, os.path.join(data_root, scale))
    clean_flights(flights, tmp_dir + "/clean")
    lacking = flights.where(
        "flight_date IS NULL OR coalesce(trim(carrier), '') = '' OR coalesce(trim(origin), '') = '' OR coalesce(trim(dest), '') = ''"
    )
    assert_same_rows(read_quarantine(spark, tmp_dir + "/clean").select(*FLIGHT_COLUMNS).collect(), lacking.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_yearly_rankings_match_reference_sql(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = yearly_rankings(read_flights(spark, data_dir)).collect()
    assert_same_rows(got, duck(data_dir).sql(YEARLY_RANKINGS_SQL).fetchall())


def test_yearly_reports_are_single_sorted_files(spark, tmp_dir):
    tree, out = os.path.join(tmp_dir, "tree"), os.path.join(tmp_dir, "out")
    build_tree(tree)
    reports = yearly_reports(scan_archives(spark, tree), out).collect()
    assert_same_rows(reports, yearly_rankings(golden_flights(spark)).collect())
    for ranking in ("airports", "carriers", "weekdays"):
        folder = os.path.join(out, "reports", "year=2008", f"ranking={ranking}")
        (name,) = [f for f in os.listdir(folder) if f.endswith(".csv")]
        with open(os.path.join(folder, name)) as file:
            lines = file.read().splitlines()
        assert lines[0] == "position,name,value"
        assert [line.split(",")[0] for line in lines[1:]] == [str(i) for i in range(1, len(lines))]
    before = sorted(os.walk(out))
    with pytest.raises(FileExistsError):
        yearly_reports(scan_archives(spark, tree), out)
    assert sorted(os.walk(out)) == before
