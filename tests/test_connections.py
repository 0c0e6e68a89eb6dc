"""Connections, delay chains, revisions and adjusted delays, on small tables
made up for the tests and against brute force on the test data."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from punctual.jobs import ingest as JI
from punctual.operators.effects import FACTORS, delay_by_carrier_and_airport
from punctual.plans.aircraft import delay_chain_airports
from punctual.plans.connections import EARLIEST_ARRIVALS_SQL, daily_earliest_arrivals, missed_connections
from punctual.plans.revisions import DELAY_REVISIONS_SQL, delay_revisions
from punctual.schema import FLIGHT_SCHEMA
from punctual.sources.tables import read_flights, read_table

from conftest import assert_same_rows, duck
from golden import d

LEGS = (
    "flight_date date, tail_num string, carrier string, flight_num string, origin string, dest string, "
    "sched_dep_time int, sched_arr_time int, dep_delay double, arr_delay double, cancelled double, diverted double"
)


def legs_of(spark, rows):
    """Legs from (day, number, origin, dest, departs, lands, delays, cancelled)."""
    full = [(d(day), "N1", "AA", number, o, e, dep, arr, late_out, late_in, cancelled, 0.0)
            for day, number, o, e, dep, arr, late_out, late_in, cancelled in rows]
    return spark.createDataFrame(full, LEGS)


def test_connections_break_by_cancellation_and_delay(spark):
    rows = [
        ("2008-12-31", "1", "CMI", "ORD", 2230, 2350, 0.0, 0.0, 0.0),
        ("2009-01-01", "2", "ORD", "LAX", 20, 300, 0.0, 0.0, 0.0),  # 30 minutes on, past midnight
        ("2009-01-01", "3", "ORD", "SFO", 250, 500, 5.0, 0.0, 0.0),  # 180 minutes on
        ("2009-01-01", "4", "ORD", "SFO", 251, 500, 0.0, 0.0, 0.0),  # a minute too long
        ("2009-01-01", "5", "ORD", "CMI", 100, 200, 0.0, 0.0, 0.0),  # back again
        ("2009-01-01", "6", "ORD", "JFK", 100, 400, None, None, 1.0),
        ("2008-12-31", "1", "CMI", "ORD", 2230, 2350, None, 1.0, 0.0),  # reported again, a minute late
    ]
    assert_same_rows(missed_connections(legs_of(spark, rows)).collect(), [("ORD", 3, 1, 1)])
    assert missed_connections(legs_of(spark, [])).count() == 0


def test_chains_count_for_the_airport_they_start_at(spark):
    day = "2008-01-01"
    rows = [
        (day, "1", "CMI", "ORD", 600, 700, 20.0, 30.0, 0.0),
        (day, "2", "ORD", "LAX", 800, 900, 25.0, 10.0, 0.0),
        (day, "3", "LAX", "SFO", 1000, 1100, 40.0, -1.0, 0.0),
        (day, "4", "SFO", "LAX", 1200, 1300, 9.0, 9.0, 0.0),  # late by itself
        (day, "5", "LAX", "SFO", 1400, 1500, 4.0, None, 0.0),
        (day, "6", "SFO", "LAX", 1600, 1700, 4.0, 50.0, 0.0),
        ("2008-01-02", "7", "LAX", "SFO", 600, 700, 50.0, 50.0, 0.0),  # another day
    ]
    expected = [("CMI", 1, 2, 35.0), ("SFO", 1, 1, 4.0)]
    assert_same_rows(delay_chain_airports(legs_of(spark, rows + rows)).collect(), expected, ordered=True)


def test_earlier_arrival_with_more_changes_wins(spark):
    day = "2008-01-01"
    rows = [
        (day, "1", "CMI", "SFO", 600, 2000, 0.0, 0.0, 0.0),
        (day, "2", "CMI", "ORD", 600, 700, 0.0, 0.0, 0.0),
        (day, "3", "ORD", "LAX", 730, 900, 0.0, 0.0, 0.0),
        (day, "4", "ORD", "SFO", 729, 800, 0.0, 0.0, 0.0),  # a minute too early
        (day, "5", "LAX", "SFO", 1000, 1100, 0.0, 0.0, 0.0),
        (day, "6", "SFO", "PHX", 2330, 10, 0.0, 0.0, 0.0),
        ("2008-01-02", "7", "PHX", "IAH", 600, 700, 0.0, 0.0, 0.0),
    ]
    found = daily_earliest_arrivals(legs_of(spark, rows), origins=["CMI"]).collect()
    assert {r.dest: (r.arrival_minute, r.stops) for r in found} == {
        "ORD": (420, []), "LAX": (540, ["ORD"]), "SFO": (660, ["ORD", "LAX"]), "PHX": (1450, ["ORD", "LAX", "SFO"]),
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_earliest_arrivals_are_journeys(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    found = daily_earliest_arrivals(read_table(spark, data_dir, "aircraft_legs")).collect()
    con = duck(data_dir)
    assert found
    assert_same_rows([tuple(r)[:4] for r in found], con.sql(EARLIEST_ARRIVALS_SQL).fetchall())
    flown = {}
    for day, origin, dest, dep, arr in con.sql(
        "SELECT flight_date, origin, dest, sched_dep_time, sched_arr_time FROM aircraft_legs WHERE cancelled = 0 "
        "AND diverted = 0 AND sched_dep_time IS NOT NULL AND sched_arr_time IS NOT NULL"
    ).fetchall():
        leaves, lands = dep // 100 * 60 + dep % 100, arr // 100 * 60 + arr % 100
        flown.setdefault((day, origin, dest), []).append((leaves, lands + 1440 * (lands < leaves)))
    for r in found:
        ready, stations = -30, [r.origin, *r.stops, r.dest]
        for a, b in zip(stations, stations[1:]):
            ready = min(lands for leaves, lands in flown[r.flight_date, a, b] if leaves >= ready + 30)
        assert ready == r.arrival_minute


def test_delay_revisions_match_reference_sql(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    con = duck(data_dir)
    records = JI.archive_ingest(spark, data_dir).toPandas()
    con.register("records", records)
    assert_same_rows(JI.carrier_delay_revisions(spark, data_dir).collect(), con.sql(DELAY_REVISIONS_SQL).fetchall())


def test_last_archive_revises_no_earlier_row(spark):
    def rows(path, *delays):
        return [(path, d("2008-01-05"), "AA", delay, 0.0, 0.0) for delay in delays]

    columns = "path string, flight_date date, carrier string, arr_delay double, cancelled double, diverted double"
    records = spark.createDataFrame(rows("b", 1.0, 3.0, None) + rows("a", 8.0) + rows("c", 0.0), columns)
    times = [("a", dt.datetime(2008, 3, 1)), ("b", dt.datetime(2008, 2, 1)), ("c", dt.datetime(2008, 3, 1))]
    arrivals = spark.createDataFrame(times, "path string, modification_time timestamp")
    month = d("2008-01-01")
    expected = [(month, "AA", "b", 1, 2, 2, 2.0, None), (month, "AA", "a", 2, 1, 3, 4.0, 2.0),
                (month, "AA", "c", 3, 1, 4, 3.0, 4.0)]
    assert_same_rows(delay_revisions(records, arrivals).collect(), expected)
    assert_same_rows(delay_revisions(records.where("path <> 'c'"), arrivals).collect(), expected[:2])


def least_squares(rows):
    """The adjusted delays by solving the normal equations of all flights."""
    names = sorted({(f, r[i]) for r in rows for i, f in enumerate(FACTORS)})
    place = {name: i + 1 for i, name in enumerate(names)}
    x = np.zeros((len(rows), len(names) + 1))
    x[:, 0] = 1
    for k, r in enumerate(rows):
        for i, f in enumerate(FACTORS):
            x[k, place[f, r[i]]] = 1
    penalty = np.eye(len(names) + 1)
    penalty[0, 0] = 0
    solved = np.linalg.solve(x.T @ x + penalty, x.T @ np.array([r[3] for r in rows]))
    return {name: solved[0] + solved[i] for name, i in place.items()}


def check_adjusted(flights):
    used = flights.where("cancelled = 0 AND diverted = 0").select(*FACTORS, "arr_delay").dropna().collect()
    expected = least_squares([tuple(r) for r in used])
    found = {(r.factor, r.name): r for r in delay_by_carrier_and_airport(flights).collect()}
    assert found.keys() == expected.keys()
    for name, delay in expected.items():
        assert found[name].adjusted_delay == pytest.approx(delay, rel=1e-4, abs=1e-7)
    for i, factor in enumerate(FACTORS):
        for name in {r[i] for r in used}:
            delays = [r.arr_delay for r in used if r[i] == name]
            assert found[factor, name].flights == len(delays)
            assert found[factor, name].avg_delay == pytest.approx(np.mean(delays))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_adjusted_delays_solve_the_normal_equations(spark, data_root, scale):
    check_adjusted(read_flights(spark, os.path.join(data_root, scale)))


@pytest.mark.parametrize("rows", [
    [("AA", "CMI", "ORD", 5.0)],
    [("AA", "CMI", "ORD", 5.0), ("AA", "CMI", "LAX", 9.0), ("AA", "LAX", "ORD", -4.0), ("AA", "LAX", "ORD", 1.0)],
    [("AA", "CMI", "ORD", 5.0), ("", "CMI", "ORD", 8.0)],
])
def test_adjusted_delays_of_few_names(spark, rows):
    full = [(d("2008-01-01"), c, "1", o, e, 900, 0.0, 1000, delay, 0.0, 0.0) for c, o, e, delay in rows]
    check_adjusted(spark.createDataFrame(full, FLIGHT_SCHEMA))


def test_adjusted_delays_of_no_flights(spark):
    assert delay_by_carrier_and_airport(spark.createDataFrame([], FLIGHT_SCHEMA)).count() == 0
