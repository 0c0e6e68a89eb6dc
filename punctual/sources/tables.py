"""Readers of the flight table and of the raw on-time tables.

The flight table is read with its fixed schema, never inferred.  From
Parquet only the columns a plan uses are read (`ReadSchema`), and row
filters are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.plans.ingest import read_ingested
from punctual.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from punctual.session import path_exists


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_flights(spark: SparkSession, data_dir: str, name: str = "flights") -> DataFrame:
    """The typed flight table of a data folder, columns in fixed order: its
    Parquet table, or the compact CSV where an archive ingest wrote to it."""
    if path_exists(spark, f"{data_dir.rstrip('/')}/_manifest"):
        return read_ingested(spark, data_dir).select(*FLIGHT_COLUMNS)
    return spark.read.schema(FLIGHT_SCHEMA).parquet(table_path(data_dir, name)).select(*FLIGHT_COLUMNS)


def register_flights(flights: DataFrame, name: str = "ontime") -> DataFrame:
    """Expose the flight table to SQL under a session view name."""
    flights.createOrReplaceTempView(name)
    return flights


def table_stream_path(data_dir: str, name: str) -> str:
    """A path pattern the file stream source accepts for a named table,
    whether the table is one Parquet file or a folder of them.  The file
    stream source needs a folder or a pattern, not a single file; the
    one-letter class matches only the table's own name."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"
