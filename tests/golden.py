"""A small flight table, invented for the tests, that covers each semantic
trap of the rankings: ties, cancelled, diverted and null-flag rows, null
delays, a null origin, a flight from an airport to itself, and a route that
qualifies only because origin and destination lists pair freely."""

from __future__ import annotations

import datetime as dt

from punctual.schema import FLIGHT_SCHEMA


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


GOLDEN_ROWS = [
    (d("2008-01-07"), "AA", "0101", "CMI", "ORD", 705, 5.0, 810, 10.0, 0.0, 0.0),
    (d("2008-01-08"), "AA", "0101", "CMI", "ORD", 655, -5.0, 750, -10.0, 0.0, 0.0),
    (d("2008-01-07"), "MQ", "4100", "CMI", "ORD", 900, 0.0, 1000, 0.0, 0.0, 0.0),
    (d("2008-01-09"), "MQ", "4102", "CMI", "PHX", 1220, 20.0, 1530, 30.0, 0.0, 0.0),
    (d("2008-01-09"), "UA", "20", "LAX", "SFO", None, None, None, None, 1.0, 0.0),
    (d("2008-01-10"), "UA", "22", "LAX", "SFO", 1440, 40.0, None, None, 0.0, 1.0),
    (d("2008-01-10"), "UA", "24", "LAX", "SFO", 2400, 10.0, 115, 4.0, 0.0, 0.0),
    (d("2008-01-11"), "WN", "7", "LAX", "SFO", 758, -2.0, 908, -7.0, 0.0, 0.0),
    (d("2008-01-12"), "DL", "300", "ATL", "PHX", 1015, 15.0, 1212, 12.0, 0.0, 0.0),
    (d("2008-01-13"), "DL", "302", "DEN", "ATL", 603, 3.0, 1106, 6.0, 0.0, 0.0),
    (d("2008-01-13"), "CO", "55", "IAH", "MIA", 830, None, 1200, None, 0.0, 0.0),
    (d("2008-01-11"), "WN", "9", "BWI", "MIA", 1001, 1.0, 1231, 1.0, None, 0.0),
    (d("2008-01-12"), "AA", "900", "LAX", "LAX", 1108, 8.0, 1142, 2.0, 0.0, 0.0),
    (d("2008-01-08"), "DL", "304", None, "ATL", 700, 0.0, 900, -3.0, 0.0, 0.0),
]


def golden_flights(spark):
    return spark.createDataFrame(GOLDEN_ROWS, FLIGHT_SCHEMA)
