"""How aircraft carry delay from one flight to the next.

The functions take the table of legs that also names each aircraft
(`tail_num`) and its scheduled times.  Beside each stands its reference SQL
over an `aircraft_legs` view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions import not_cancelled


def tail_departures(legs: DataFrame) -> DataFrame:
    """One row per aircraft, date and scheduled departure time, over legs not
    cancelled, with the greatest reported delays.

    Reports of one departure merge before the shuffle, so a tail number that
    very many rows share holds at most one row per minute of each day."""
    used = legs.where(not_cancelled()).dropna(subset=["tail_num", "flight_date", "sched_dep_time"])
    return used.groupBy("tail_num", "flight_date", "sched_dep_time").agg(
        F.max("dep_delay").alias("dep_delay"), F.max("arr_delay").alias("arr_delay")
    )


def delay_propagation_by_tail(legs: DataFrame) -> DataFrame:
    """Each departure that has an earlier one of the same aircraft, with how
    much of that one's arrival delay it still carries: the smaller of the
    inbound and its own departure delay, at least 0, null if either is."""
    flown = Window.partitionBy("tail_num").orderBy("flight_date", "sched_dep_time")
    carried = F.greatest(F.least("inbound_delay", "dep_delay"), F.lit(0.0))
    return (
        tail_departures(legs)
        .select(
            "tail_num",
            "flight_date",
            "sched_dep_time",
            F.lag("flight_date").over(flown).alias("prev_flight_date"),
            F.lag("sched_dep_time").over(flown).alias("prev_sched_dep_time"),
            F.lag("arr_delay").over(flown).alias("inbound_delay"),
            "dep_delay",
        )
        .where(F.col("prev_flight_date").isNotNull())
        .withColumn("carried_delay", F.when(F.col("inbound_delay").isNotNull() & F.col("dep_delay").isNotNull(), carried))
    )


DELAY_PROPAGATION_BY_TAIL_SQL = """
WITH departures AS (
  SELECT tail_num, flight_date, sched_dep_time, max(dep_delay) AS dep_delay, max(arr_delay) AS arr_delay
  FROM aircraft_legs
  WHERE cancelled = 0 AND tail_num IS NOT NULL AND flight_date IS NOT NULL AND sched_dep_time IS NOT NULL
  GROUP BY ALL
), flown AS (
  SELECT tail_num, flight_date, sched_dep_time,
         lag(flight_date) OVER w AS prev_flight_date, lag(sched_dep_time) OVER w AS prev_sched_dep_time,
         lag(arr_delay) OVER w AS inbound_delay, dep_delay
  FROM departures WINDOW w AS (PARTITION BY tail_num ORDER BY flight_date, sched_dep_time)
)
SELECT *, CASE WHEN inbound_delay IS NOT NULL AND dep_delay IS NOT NULL
               THEN greatest(least(inbound_delay, dep_delay), 0) END AS carried_delay
FROM flown WHERE prev_flight_date IS NOT NULL
"""


def delay_chain_airports(legs: DataFrame) -> DataFrame:
    """Airports by the delay that starts there and that aircraft carry through
    the rest of their day, most minutes first.

    A departure inherits the smaller of the inbound and its own delay if both
    are above 0.  Departures that inherit in succession form a chain with the
    one before them, and their minutes count for the airport it left.  One
    ordering of each aircraft's day serves all steps."""
    used = legs.where(not_cancelled()).dropna(subset=["tail_num", "flight_date", "sched_dep_time", "origin"])
    departures = used.groupBy("tail_num", "flight_date", "sched_dep_time").agg(
        F.max("dep_delay").alias("dep_delay"), F.max("arr_delay").alias("arr_delay"), F.min("origin").alias("origin")
    )
    day = Window.partitionBy("tail_num", "flight_date").orderBy("sched_dep_time")
    inbound = F.lag("arr_delay").over(day)
    late = (inbound > 0) & (F.col("dep_delay") > 0)
    start = F.last(F.when(F.col("inherited").isNull(), F.col("origin")), ignorenulls=True).over(day)
    return (
        departures.withColumn("inherited", F.when(late, F.least(inbound, "dep_delay")))
        .select(
            start.alias("airport"),
            "inherited",
            F.lag("inherited").over(day).isNull().alias("first"),
        )
        .where(F.col("inherited").isNotNull())
        .groupBy("airport")
        .agg(
            F.count_if("first").alias("chains"),
            F.count(F.lit(1)).alias("late_flights"),
            F.sum("inherited").alias("carried_minutes"),
        )
        .orderBy(F.desc("carried_minutes"), "airport")
    )


DELAY_CHAIN_AIRPORTS_SQL = """
WITH departures AS (
  SELECT tail_num, flight_date, sched_dep_time, min(origin) AS origin,
         max(dep_delay) AS dep_delay, max(arr_delay) AS arr_delay
  FROM aircraft_legs
  WHERE cancelled = 0 AND tail_num IS NOT NULL AND flight_date IS NOT NULL
    AND sched_dep_time IS NOT NULL AND origin IS NOT NULL
  GROUP BY ALL
), flown AS (
  SELECT *, lag(arr_delay) OVER (PARTITION BY tail_num, flight_date ORDER BY sched_dep_time) AS inbound FROM departures
), carried AS (
  SELECT *, CASE WHEN inbound > 0 AND dep_delay > 0 THEN least(inbound, dep_delay) END AS inherited FROM flown
), numbered AS (
  SELECT *, count_if(inherited IS NULL) OVER (PARTITION BY tail_num, flight_date ORDER BY sched_dep_time) AS chain
  FROM carried
), chains AS (
  SELECT arg_min(origin, sched_dep_time) AS airport, count(*) - 1 AS late_flights, sum(inherited) AS minutes
  FROM numbered GROUP BY tail_num, flight_date, chain HAVING count(*) > 1
)
SELECT airport, count(*) AS chains, CAST(sum(late_flights) AS BIGINT) AS late_flights, sum(minutes) AS carried_minutes
FROM chains GROUP BY airport ORDER BY carried_minutes DESC, airport
"""
