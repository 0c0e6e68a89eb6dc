"""The six rankings on the invented golden table, with expected results
worked out by hand from the rules."""

from __future__ import annotations

import pytest

from punctual.plans import analyses as A

from golden import golden_flights


@pytest.fixture(scope="module")
def flights(spark):
    return golden_flights(spark).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_airport_traffic(flights):
    assert rows(A.airport_traffic(flights)) == [
        ("LAX", 6), ("CMI", 4), ("SFO", 4), ("ATL", 3), ("ORD", 3), ("MIA", 2),
        ("PHX", 2), ("BWI", 1), ("DEN", 1), ("IAH", 1), (None, 0),
    ]


def test_airport_traffic_union_form_is_equal(flights):
    assert rows(A.airport_traffic_by_union(flights)) == rows(A.airport_traffic(flights))


def test_carrier_arrival_delay(flights):
    got = rows(A.carrier_arrival_delay(flights))
    assert [c for c, _ in got] == ["WN", "AA", "UA", "DL", "MQ", "CO"]
    assert got[1][1] == pytest.approx(2 / 3)
    assert got[5][1] is None
    assert dict(got)["DL"] == 5.0 and dict(got)["MQ"] == 15.0


def test_weekday_arrival_delay(flights):
    assert rows(A.weekday_arrival_delay(flights)) == [
        ("FRIDAY", -7.0), ("TUESDAY", -6.5), ("THURSDAY", 4.0), ("MONDAY", 5.0),
        ("SUNDAY", 6.0), ("SATURDAY", 7.0), ("WEDNESDAY", 30.0),
    ]


def test_carriers_by_origin(flights):
    assert rows(A.carriers_by_origin(flights)) == [
        ("CMI", "AA", 0.0), ("CMI", "MQ", 10.0), ("IAH", "CO", None),
        ("LAX", "WN", -2.0), ("LAX", "AA", 8.0), ("LAX", "UA", 25.0),
    ]


def test_destinations_by_origin(flights):
    assert rows(A.destinations_by_origin(flights)) == [
        ("CMI", "ORD", 0.0), ("CMI", "PHX", 20.0), ("IAH", "MIA", None),
        ("LAX", "LAX", 8.0), ("LAX", "SFO", 16.0),
    ]


def test_carriers_by_route(flights):
    assert rows(A.carriers_by_route(flights)) == [
        ("ATL", "PHX", "DL", 12.0), ("CMI", "ORD", "AA", 0.0), ("CMI", "ORD", "MQ", 0.0),
        ("CMI", "PHX", "MQ", 30.0), ("LAX", "LAX", "AA", 2.0), ("LAX", "SFO", "WN", -7.0),
        ("LAX", "SFO", "UA", 4.0),
    ]


def test_key_collapse_keeps_smallest_carrier(flights):
    got = rows(A.carriers_by_route_key_collapse(flights))
    assert len(got) == 6
    assert ("CMI", "ORD", 0.0, "AA") in got
    assert all(r[3] != "MQ" or r[1] != "ORD" for r in got)


def test_top_k_cuts_and_ranks(flights):
    got = rows(A.top_airports(flights, k=3))
    assert got == [(1, "LAX", 6), (2, "CMI", 4), (3, "SFO", 4)]
    per_origin = rows(A.top_carriers_by_origin(flights, k=1))
    assert per_origin == [("CMI", 1, "AA", 0.0), ("IAH", 1, "CO", None), ("LAX", 1, "WN", -2.0)]


def test_weekday_name_law(flights):
    names = dict(rows(A.flight_weekday_name(flights)))
    import datetime as dt

    assert names[dt.date(2008, 1, 7)] == "MONDAY"
    for day, name in names.items():
        other = day + dt.timedelta(days=7)
        if other in names:
            assert names[other] == name
