"""Streaming ingest and analyses.

Each analysis keeps its running aggregate (counts and sums per key) in
Spark's state store, checkpointed with the query, and upserts changed keys
through `punctual.streaming.sinks`.  The ingest streams are stateless and
write through exactly-once sinks.  All functions take a streaming
DataFrame and return the streaming result; `punctual.jobs.streaming`
starts them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions import completed, from_airports, not_cancelled, weekday_name
from punctual.operators.aggregates import endpoint_counts, mean_delay
from punctual.schema import DEFAULT_ORIGINS, FLIGHT_SCHEMA
from punctual.sources import raw as R


def flight_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flight records arriving as Parquet files under `path`."""
    reader = spark.readStream.schema(FLIGHT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def line_stream(spark: SparkSession, path: str, schema: str = "path string, line_no bigint, line string") -> DataFrame:
    """Raw CSV lines (path, line_no, line) arriving as Parquet files."""
    return spark.readStream.schema(schema).parquet(path)


def archive_stream(spark: SparkSession, root: str) -> DataFrame:
    """Files landing anywhere below `root`, as an archive tree stream; the
    source remembers every file it has listed, so each is read once."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", True)
        .load(root)
        .select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"), "length", "content")
    )


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Running departures plus arrivals per airport."""
    return endpoint_counts(flights)


def carrier_arrival_delay(flights: DataFrame) -> DataFrame:
    """Running mean arrival delay per carrier over completed flights."""
    return mean_delay(flights.where(completed()), ["carrier"], "arr_delay")


def weekday_arrival_delay(flights: DataFrame) -> DataFrame:
    """Running mean arrival delay per weekday over completed flights."""
    rows = flights.where(completed()).select(weekday_name("flight_date").alias("weekday"), "arr_delay")
    return mean_delay(rows, ["weekday"], "arr_delay")


def carriers_by_origin(flights: DataFrame, origins: Iterable[str] = DEFAULT_ORIGINS) -> DataFrame:
    """Running mean departure delay per listed origin and carrier."""
    rows = flights.where(not_cancelled() & from_airports(origins))
    return mean_delay(rows, ["origin", "carrier"], "dep_delay")


def daily_airport_traffic(flights: DataFrame) -> DataFrame:
    """Running departures plus arrivals per flight date and airport, with no
    watermark: a late row still updates its own, earlier day."""
    return endpoint_counts(flights, "flight_date")


def watermarked_daily_traffic(flights: DataFrame, delay: str = "30 days") -> DataFrame:
    """Departures plus arrivals per day and airport with an event-time
    watermark: records dated more than `delay` before the newest date seen
    are dropped, and the state of days behind the watermark is released.

    As everywhere in Spark, a micro-batch drops late records against the
    watermark the previous batch ended with, so records are never dropped
    while within `delay` and are dropped from the batch after next."""
    dated = flights.withColumn("event_time", F.col("flight_date").cast("timestamp"))
    return (
        dated.withWatermark("event_time", delay)
        .select("event_time", F.explode(F.array("origin", "dest")).alias("airport"))
        .groupBy("event_time", "airport")
        .agg(F.count("airport").alias("flights"))
        .select(F.col("event_time").cast("date").alias("flight_date"), "airport", "flights")
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """Typed flight records of streamed raw lines, header lines dropped."""
    return R.raw_lines_ingest(lines)


# Reference SQL for the final state of the daily airport traffic stream.
DAILY_AIRPORT_TRAFFIC_SQL = """
SELECT flight_date, airport, CAST(count(airport) AS BIGINT) AS flights
FROM (SELECT flight_date, origin AS airport FROM flights
      UNION ALL SELECT flight_date, dest FROM flights)
GROUP BY flight_date, airport
"""
