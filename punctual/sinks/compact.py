"""Compact flight records: headerless CSV with the eleven columns in their
fixed order, read back with the fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from punctual.sinks.reports import CSV_TEXT_OPTIONS


# Text may hold line breaks, so a file is read by one task; this bounds it.
RECORDS_PER_FILE = 2_000_000


def write_compact(flights: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace `path` with the flights as headerless eleven-field CSV; with
    `partition_by`, one folder of files per value of that column."""
    cols = list(FLIGHT_COLUMNS) + ([partition_by] if partition_by else [])
    writer = flights.select(*cols).write.mode("overwrite").options(header=False, **CSV_TEXT_OPTIONS)
    writer = writer.option("maxRecordsPerFile", RECORDS_PER_FILE)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(partition_by)
    writer.csv(path)


def read_compact(spark: SparkSession, path: str) -> DataFrame:
    """Compact CSV with the fixed flight schema, never inferred."""
    return spark.read.schema(FLIGHT_SCHEMA).options(header=False, multiLine=True, **CSV_TEXT_OPTIONS).csv(path)


# Reference SQL: the flight table, with empty text allowed to read back null.
COMPACT_CSV_ROUNDTRIP_SQL = """
SELECT flight_date, NULLIF(carrier, '') AS carrier, NULLIF(flight_num, '') AS flight_num,
       NULLIF(origin, '') AS origin, NULLIF(dest, '') AS dest, dep_time, dep_delay,
       arr_time, arr_delay, cancelled, diverted
FROM flights
"""
