"""Publishing the rankings: three single-file CSV reports and three keyed
tables, each readable back with its fixed schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from punctual.operators.ranking import delay_order, traffic_order
from punctual.plans import analyses as A
from punctual.schema import DEFAULT_ORIGINS, DEFAULT_ROUTE_DESTS, DEFAULT_ROUTE_ORIGINS
from punctual.sinks.keyed import lookup, read_keyed, write_keyed
from punctual.sinks.reports import read_report, write_report

AIRPORT_TRAFFIC_SCHEMA = T.StructType(
    [T.StructField("airport", T.StringType()), T.StructField("flights", T.LongType())]
)
CARRIER_DELAY_SCHEMA = T.StructType(
    [T.StructField("carrier", T.StringType()), T.StructField("avg_delay", T.DoubleType())]
)
WEEKDAY_DELAY_SCHEMA = T.StructType(
    [T.StructField("weekday", T.StringType()), T.StructField("avg_delay", T.DoubleType())]
)
CARRIERS_BY_ORIGIN_SCHEMA = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("avg_delay", T.DoubleType()),
    ]
)
DESTINATIONS_BY_ORIGIN_SCHEMA = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("avg_delay", T.DoubleType()),
    ]
)
CARRIERS_BY_ROUTE_SCHEMA = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("avg_delay", T.DoubleType()),
    ]
)

# --------------------------------------------------------------------------
# Reports


def airport_traffic_report(flights: DataFrame, out_path: str) -> DataFrame:
    """Write the full airport traffic ranking as one CSV report and return
    it as read back."""
    write_report(A.airport_traffic(flights), out_path, traffic_order("airport"))
    return read_report(flights.sparkSession, out_path, AIRPORT_TRAFFIC_SCHEMA)


def carrier_delay_report(flights: DataFrame, out_path: str) -> DataFrame:
    """Write the carrier ranking by mean arrival delay as one CSV report."""
    write_report(A.carrier_arrival_delay(flights), out_path, delay_order("carrier"))
    return read_report(flights.sparkSession, out_path, CARRIER_DELAY_SCHEMA)


def weekday_delay_report(flights: DataFrame, out_path: str, show: bool = True) -> DataFrame:
    """Write the weekday ranking as one CSV report and print it."""
    write_report(A.weekday_arrival_delay(flights), out_path, delay_order("weekday"))
    report = read_report(flights.sparkSession, out_path, WEEKDAY_DELAY_SCHEMA)
    if show:
        report.show(truncate=False)
    return report


# --------------------------------------------------------------------------
# Keyed tables, partitioned by origin


def keyed_carriers_by_origin(
    flights: DataFrame, out_path: str, origins: Iterable[str] = DEFAULT_ORIGINS
) -> DataFrame:
    """Publish carriers by origin, one folder per origin, clustered by mean
    delay; all tied rows are kept."""
    rows = A.mean_departure_delay_by_origin(flights, "carrier", origins, False)
    write_keyed(rows, out_path, ["origin"], ["avg_delay", "carrier"])
    return read_keyed(flights.sparkSession, out_path, CARRIERS_BY_ORIGIN_SCHEMA)


def keyed_destinations_by_origin(
    flights: DataFrame, out_path: str, origins: Iterable[str] = DEFAULT_ORIGINS
) -> DataFrame:
    """Publish destinations by origin, one folder per origin, clustered by
    mean delay."""
    rows = A.mean_departure_delay_by_origin(flights, "dest", origins, False)
    write_keyed(rows, out_path, ["origin"], ["avg_delay", "dest"])
    return read_keyed(flights.sparkSession, out_path, DESTINATIONS_BY_ORIGIN_SCHEMA)


def keyed_carriers_by_route(
    flights: DataFrame,
    out_path: str,
    origins: Iterable[str] = DEFAULT_ROUTE_ORIGINS,
    dests: Iterable[str] = DEFAULT_ROUTE_DESTS,
) -> DataFrame:
    """Publish carriers by route, one folder per origin, clustered by
    destination and then mean delay."""
    write_keyed(
        A.mean_arrival_delay_by_route(flights, origins, dests, False),
        out_path,
        ["origin"],
        ["dest", "avg_delay", "carrier"],
    )
    return read_keyed(flights.sparkSession, out_path, CARRIERS_BY_ROUTE_SCHEMA)


def lookup_carriers_by_origin(spark: SparkSession, table: str, origin: str, k: int = 10) -> DataFrame:
    """The k best carriers of one origin from a published carriers-by-origin
    table; only that origin's folder is read."""
    best = lookup(spark, table, CARRIERS_BY_ORIGIN_SCHEMA, delay_order("carrier"), k, origin=origin)
    return best.select("rank", "origin", "carrier", "avg_delay")


def lookup_carriers_by_route(
    spark: SparkSession, table: str, origin: str, dest: str, k: int = 10
) -> DataFrame:
    """The k best carriers of one route from a published carriers-by-route
    table; only the origin's folder is read."""
    best = lookup(
        spark, table, CARRIERS_BY_ROUTE_SCHEMA, delay_order("carrier"), k, origin=origin, dest=dest
    )
    return best.select("rank", "origin", "dest", "carrier", "avg_delay")



# Reference SQL for the default lookups (origin LAX; route LAX to SFO).
KEYED_LOOKUP_ORIGIN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_delay NULLS LAST, carrier NULLS LAST) AS INTEGER) AS rank,
       origin, carrier, avg_delay
FROM (SELECT origin, carrier, avg(dep_delay) AS avg_delay FROM flights
      WHERE cancelled = 0 AND origin = 'LAX' GROUP BY origin, carrier)
ORDER BY rank LIMIT 10
"""

KEYED_LOOKUP_ROUTE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_delay NULLS LAST, carrier NULLS LAST) AS INTEGER) AS rank,
       origin, dest, carrier, avg_delay
FROM (SELECT origin, dest, carrier, avg(arr_delay) AS avg_delay FROM flights
      WHERE cancelled = 0 AND diverted = 0 AND origin = 'LAX' AND dest = 'SFO'
      GROUP BY origin, dest, carrier)
ORDER BY rank LIMIT 10
"""
