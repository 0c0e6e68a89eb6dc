"""Changing flights: planned connections that broke, and the earliest arrivals
a day's timetable allows.

The functions take the table of legs with scheduled times.  Clock times become
minutes, so that waits across midnight need no special case.  Beside each
function stands its reference SQL over an `aircraft_legs` view."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions import completed, from_airports, minute_of_day
from punctual.schema import DEFAULT_ROUTE_ORIGINS
from punctual.session import checkpoint_root

PLANNED_FLIGHT = ["flight_date", "carrier", "flight_num", "origin", "dest", "sched_dep_time", "sched_arr_time"]


def with_schedule(legs: DataFrame) -> DataFrame:
    """Legs with their scheduled `departure` and `arrival` in minutes into the
    flight date; an arrival below its departure is on the next day."""
    departure, arrival = minute_of_day("sched_dep_time"), minute_of_day("sched_arr_time")
    return legs.withColumns(
        {"departure": departure, "arrival": F.when(arrival < departure, arrival + 1440).otherwise(arrival)}
    )


def missed_connections(legs: DataFrame, min_change: int = 30, max_wait: int = 180) -> DataFrame:
    """For every airport, the planned connections there, and how many of them
    were cancelled or missed.

    Two flights connect if the second leaves, for another airport than the
    first came from, `min_change` to `max_wait` minutes after the first's
    scheduled arrival.  Without a cancelled or diverted flight the connection is
    missed if delays leave less than `min_change` minutes.

    Departures lie in slots as long as the span of waits, so an arrival meets
    those of two slots only.  Pairs are counted where they arise and never
    shuffled."""
    flights = with_schedule(
        legs.dropna(subset=[*PLANNED_FLIGHT, "cancelled", "diverted"])
        .groupBy(*PLANNED_FLIGHT)
        .agg(
            ((F.max("cancelled") != 0) | (F.max("diverted") != 0)).alias("broken"),
            F.coalesce(F.max("dep_delay"), F.lit(0.0)).alias("dep_delay"),
            F.coalesce(F.max("arr_delay"), F.lit(0.0)).alias("arr_delay"),
        )
    )
    day = F.unix_date("flight_date").cast("long") * 1440
    slot = max_wait - min_change + 1

    def slot_of(minute):
        return F.floor(minute / slot)

    first = flights.select(
        F.col("dest").alias("airport"),
        F.col("origin").alias("came_from"),
        (day + F.col("arrival")).alias("lands"),
        F.col("arr_delay").alias("late_in"),
        F.col("broken").alias("first_broken"),
    ).withColumn("slot", F.explode(F.sequence(slot_of(F.col("lands") + min_change), slot_of(F.col("lands") + max_wait))))
    second = flights.select(
        F.col("origin").alias("airport"),
        F.col("dest").alias("goes_to"),
        (day + F.col("departure")).alias("leaves"),
        F.col("dep_delay").alias("late_out"),
        F.col("broken").alias("second_broken"),
    ).withColumn("slot", slot_of(F.col("leaves")))
    wait = F.col("leaves") - F.col("lands")
    broken = F.col("first_broken") | F.col("second_broken")
    return (
        first.join(second, ["airport", "slot"])
        .where(wait.between(min_change, max_wait) & (F.col("came_from") != F.col("goes_to")))
        .groupBy("airport")
        .agg(
            F.count(F.lit(1)).alias("connections"),
            F.count_if(broken).alias("cancelled"),
            F.count_if(~broken & (wait + F.col("late_out") - F.col("late_in") < min_change)).alias("missed"),
        )
    )


MISSED_CONNECTIONS_SQL = """
WITH flights AS (
  SELECT flight_date, carrier, flight_num, origin, dest,
         (flight_date - DATE '1970-01-01') * 1440 AS day,
         sched_dep_time // 100 * 60 + sched_dep_time % 100 AS departure,
         sched_arr_time // 100 * 60 + sched_arr_time % 100 AS arrival,
         max(cancelled) <> 0 OR max(diverted) <> 0 AS broken,
         coalesce(max(dep_delay), 0) AS dep_delay, coalesce(max(arr_delay), 0) AS arr_delay
  FROM aircraft_legs
  WHERE flight_date IS NOT NULL AND carrier IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL
    AND dest IS NOT NULL AND sched_dep_time IS NOT NULL AND sched_arr_time IS NOT NULL
    AND cancelled IS NOT NULL AND diverted IS NOT NULL
  GROUP BY flight_date, carrier, flight_num, origin, dest, sched_dep_time, sched_arr_time
), timed AS (
  SELECT *, day + departure AS leaves, day + arrival + CASE WHEN arrival < departure THEN 1440 ELSE 0 END AS lands
  FROM flights
)
SELECT a.dest AS airport, count(*) AS connections, count_if(a.broken OR b.broken) AS cancelled,
       count_if(NOT a.broken AND NOT b.broken
                AND b.leaves + b.dep_delay - a.lands - a.arr_delay < 30) AS missed
FROM timed a JOIN timed b
  ON a.dest = b.origin AND a.origin <> b.dest AND b.leaves BETWEEN a.lands + 30 AND a.lands + 180
GROUP BY a.dest
"""


def daily_earliest_arrivals(
    legs: DataFrame, origins: Iterable[str] = DEFAULT_ROUTE_ORIGINS, min_change: int = 30
) -> DataFrame:
    """For every date, listed origin and airport that flights of that date
    reach from it, the earliest scheduled arrival and the airports where that
    journey changes.

    All dates are searched together.  Each step extends the journeys that the
    last one improved by one flight and keeps the earliest per airport, until
    none improves: as many steps as the longest such journey has flights."""
    checkpoint_root(legs.sparkSession)
    used = legs.where(completed() & (F.col("origin") != F.col("dest"))).dropna(
        subset=["flight_date", "sched_dep_time", "sched_arr_time"]
    )
    timetable = (
        with_schedule(used)
        .groupBy("flight_date", F.col("origin").alias("airport"), F.col("dest").alias("next"), "departure")
        .agg(F.min("arrival").alias("arrival"))
        .checkpoint()
    )

    def journey(stops):
        return F.struct("arrival", stops.alias("stops"))

    place = ["flight_date", "origin", "dest"]
    reached = (
        timetable.where(from_airports(origins, "airport"))
        .groupBy("flight_date", F.col("airport").alias("origin"), F.col("next").alias("dest"))
        .agg(F.min(journey(F.array().cast("array<string>"))).alias("best"), F.lit(True).alias("improved"))
        .checkpoint()
    )
    while not (improved := reached.where("improved")).isEmpty():
        onward = (
            improved.select("flight_date", "origin", F.col("dest").alias("airport"), "best")
            .join(timetable, ["flight_date", "airport"])
            .where((F.col("departure") >= F.col("best.arrival") + min_change) & (F.col("next") != F.col("origin")))
            .groupBy("flight_date", "origin", F.col("next").alias("dest"))
            .agg(F.min(journey(F.concat("best.stops", F.array("airport")))).alias("best"))
        )
        before = F.min("known")
        reached = (
            reached.select(*place, "best", F.col("best.arrival").alias("known"))
            .unionByName(onward.withColumn("known", F.lit(None).cast("int")))
            .groupBy(*place)
            .agg(
                F.min("best").alias("best"),
                (before.isNull() | (F.min("best.arrival") < before)).alias("improved"),
            )
            .checkpoint()
        )
    return reached.select(*place, F.col("best.arrival").alias("arrival_minute"), "best.stops")


# Any journey with the earliest arrival may be named, so its stops are not stated.
EARLIEST_ARRIVALS_SQL = """
WITH RECURSIVE timed AS (
  SELECT flight_date, origin, dest, sched_dep_time // 100 * 60 + sched_dep_time % 100 AS departure,
         sched_arr_time // 100 * 60 + sched_arr_time % 100 AS arrival
  FROM aircraft_legs WHERE cancelled = 0 AND diverted = 0
), timetable AS (
  SELECT DISTINCT flight_date, origin, dest, departure,
         arrival + CASE WHEN arrival < departure THEN 1440 ELSE 0 END AS arrival
  FROM timed
  WHERE flight_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND departure IS NOT NULL AND arrival IS NOT NULL
), journeys(flight_date, origin, dest, arrival) AS (
  SELECT flight_date, origin, dest, arrival FROM timetable
  WHERE origin IN ('CMI', 'IND', 'DFW', 'LAX', 'JFK', 'ATL')
  UNION
  SELECT j.flight_date, j.origin, t.dest, t.arrival
  FROM journeys j JOIN timetable t
    ON t.flight_date = j.flight_date AND t.origin = j.dest AND t.departure >= j.arrival + 30
)
SELECT flight_date, origin, dest, CAST(min(arrival) AS INTEGER) AS arrival_minute
FROM journeys WHERE origin <> dest GROUP BY ALL
"""
