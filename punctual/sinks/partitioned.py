"""The flight table stored once as Parquet partitioned by month, so later
analyses read typed columns (vectorised, pruned, with pushed filters) and
month filters read only the months asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctual.functions import month_start
from punctual.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA

MONTHLY_SCHEMA = T.StructType(FLIGHT_SCHEMA.fields + [T.StructField("month", T.DateType())])


def write_by_month(flights: DataFrame, path: str, max_records_per_file: int = 2_000_000) -> None:
    """Replace `path` with the flights partitioned by their month.

    Rows are rebalanced by month first: adaptive execution splits large months
    and joins small ones, so a month has few files however many tasks read the
    flights."""
    (
        flights.select(*FLIGHT_COLUMNS, month_start("flight_date").alias("month"))
        .hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("month")
        .parquet(path)
    )


def read_by_month(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    """The month-partitioned table; with `month` (yyyy-MM-01), that month's
    partition only."""
    table = spark.read.schema(MONTHLY_SCHEMA).parquet(path).select(*MONTHLY_SCHEMA.fieldNames())
    if month is not None:
        table = table.where(F.col("month") == F.lit(month).cast("date"))
    return table


# Reference SQL: every flight with its month.
FLIGHTS_PARTITIONED_WRITE_SQL = """
SELECT *, CAST(date_trunc('month', flight_date) AS DATE) AS month FROM flights
"""
