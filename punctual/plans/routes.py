"""Trips over a stopover, and the periods in which carriers serve routes.

Both first reduce the flights to small tables by airport and date or month, so
a hub's flights never multiply and nothing grows with the reports of a route.
Beside each function stands its reference SQL over a `flights` view."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions import completed, from_airports, month_start, not_cancelled
from punctual.schema import DEFAULT_ROUTE_DESTS, DEFAULT_ROUTE_ORIGINS


def best_flights(flights: DataFrame, name: str) -> DataFrame:
    """The least delayed completed flight per origin, destination and date as
    the struct `name`: its delay, carrier and flight number."""
    used = flights.where(completed() & F.col("arr_delay").isNotNull() & F.col("flight_date").isNotNull())
    leg = F.struct(F.col("arr_delay").alias("delay"), "carrier", "flight_num")
    return (
        used.where(F.col("origin") != F.col("dest")).groupBy("origin", "dest", "flight_date").agg(F.min(leg).alias(name))
    )


def best_two_leg_trips(
    flights: DataFrame,
    origins: Iterable[str] = DEFAULT_ROUTE_ORIGINS,
    dests: Iterable[str] = DEFAULT_ROUTE_DESTS,
    stay_days: int = 2,
) -> DataFrame:
    """For every origin, destination and day, the trip of two completed
    flights with the least total arrival delay: to any stopover, and from there
    `stay_days` later.  All three airports differ.

    A total is least where both its flights are, so each side keeps one flight
    per airports and date before they meet: a stopover and day holds at most
    one row per listed airport on either side."""
    first = best_flights(flights.where(from_airports(origins)), "first").withColumnRenamed("dest", "stop")
    second = best_flights(flights.where(from_airports(dests, "dest")), "second").select(
        F.col("origin").alias("stop"), "dest", F.date_sub("flight_date", stay_days).alias("flight_date"), "second"
    )
    trip = F.struct((F.col("first.delay") + F.col("second.delay")).alias("total_delay"), "stop", "first", "second")
    best = (
        first.join(second, ["stop", "flight_date"])
        .where(F.col("origin") != F.col("dest"))
        .groupBy("origin", "dest", "flight_date")
        .agg(F.min(trip).alias("trip"))
    )
    return best.select(
        "origin",
        "dest",
        "flight_date",
        "trip.total_delay",
        "trip.stop",
        F.col("trip.first.carrier").alias("first_carrier"),
        F.col("trip.first.flight_num").alias("first_flight_num"),
        F.col("trip.second.carrier").alias("second_carrier"),
        F.col("trip.second.flight_num").alias("second_flight_num"),
    )


# Any trip with the least total may be named, so only the totals are stated.
BEST_TWO_LEG_TOTALS_SQL = """
WITH used AS (
  SELECT * FROM flights
  WHERE cancelled = 0 AND diverted = 0 AND flight_date IS NOT NULL AND arr_delay IS NOT NULL
)
SELECT a.origin, b.dest, a.flight_date, min(a.arr_delay + b.arr_delay) AS total_delay
FROM used a JOIN used b ON a.dest = b.origin AND b.flight_date = a.flight_date + 2
WHERE a.origin IN ('CMI', 'IND', 'DFW', 'LAX', 'JFK', 'ATL')
  AND b.dest IN ('ORD', 'CMH', 'IAH', 'SFO', 'LAX', 'PHX')
  AND a.origin <> a.dest AND b.origin <> b.dest AND a.origin <> b.dest
GROUP BY ALL
"""


def route_service_periods(flights: DataFrame) -> DataFrame:
    """Unbroken runs of calendar months in which a carrier flew a route, with
    the flights not cancelled in each.

    Flights are counted by month first.  In a run, the month's number less its
    place among the route's months stays the same."""
    used = flights.where(not_cancelled()).dropna(subset=["flight_date", "carrier", "origin", "dest"])
    route = ["carrier", "origin", "dest"]
    months = used.groupBy(*route, month_start("flight_date").alias("month")).agg(F.count(F.lit(1)).alias("flights"))
    place = F.row_number().over(Window.partitionBy(*route).orderBy("month"))
    return (
        months.withColumn("run", F.year("month") * 12 + F.month("month") - place)
        .groupBy(*route, "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).cast("int").alias("months"),
            F.sum("flights").alias("flights"),
        )
        .drop("run")
    )


ROUTE_SERVICE_PERIODS_SQL = """
WITH months AS (
  SELECT carrier, origin, dest, CAST(date_trunc('month', flight_date) AS DATE) AS month, count(*) AS flights
  FROM flights
  WHERE cancelled = 0 AND flight_date IS NOT NULL AND carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
  GROUP BY ALL
), starts AS (
  SELECT *, coalesce(lag(month) OVER w <> month - INTERVAL 1 MONTH, true) AS opens
  FROM months WINDOW w AS (PARTITION BY carrier, origin, dest ORDER BY month)
), periods AS (
  SELECT *, count_if(opens) OVER (PARTITION BY carrier, origin, dest ORDER BY month) AS period FROM starts
)
SELECT carrier, origin, dest, min(month) AS first_month, max(month) AS last_month,
       CAST(count(*) AS INTEGER) AS months, CAST(sum(flights) AS BIGINT) AS flights
FROM periods GROUP BY carrier, origin, dest, period
"""
