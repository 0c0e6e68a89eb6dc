"""Cleaning the flight table: unified codes, no repeated records, and a
quarantine table for records that cannot be used."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctual.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA

CODES = ("carrier", "origin", "dest")
REQUIRED = ("flight_date", *CODES)
QUARANTINE_SCHEMA = T.StructType([*FLIGHT_SCHEMA.fields, T.StructField("reason", T.StringType())])


def clean_code(code: Column) -> Column:
    """A carrier or airport code without spaces around it and in upper case;
    null if nothing is left."""
    return F.nullif(F.translate(F.trim(code), ascii_lowercase, ascii_uppercase), F.lit(""))


def clean_flights(flights: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean flights and the rejected ones below `out_dir`, replacing
    what an earlier run left there, and return the clean ones.

    Records equal in all cleaned columns are kept once.  A record without a
    date, carrier or airport goes to the quarantine table as it came and as
    often as it came, with the missing columns as its `reason`.  Both tables
    come from one scan and one shuffle: a rejected record is grouped under its
    own number, which also spreads them, and an accepted one with its repeats."""
    cleaned = {c: clean_code(F.col(c)) if c in CODES else F.col(c) for c in FLIGHT_COLUMNS}
    missing = F.concat_ws(", ", *(F.when(cleaned[c].isNull(), F.lit(f"no {c}")) for c in REQUIRED))
    judged = flights.select(
        *FLIGHT_COLUMNS, F.nullif(missing, F.lit("")).alias("reason"), F.monotonically_increasing_id().alias("number")
    )
    accepted = F.col("reason").isNull()
    rows = judged.select(
        *(F.when(accepted, cleaned[c]).otherwise(F.col(c)).alias(c) for c in FLIGHT_COLUMNS),
        "reason",
        F.when(~accepted, F.col("number")).alias("number"),
        F.when(accepted, "clean").otherwise("quarantine").alias("part"),
    )
    rows.distinct().drop("number").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "part"
    ).parquet(out_dir)
    return read_clean(flights.sparkSession, out_dir)


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean flights that `clean_flights` wrote."""
    return read_part(spark, out_dir, "clean", FLIGHT_SCHEMA)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected flights, as they came, with the reason."""
    return read_part(spark, out_dir, "quarantine", QUARANTINE_SCHEMA)


def read_part(spark: SparkSession, out_dir: str, part: str, schema: T.StructType) -> DataFrame:
    """One of both tables; a part without rows has no folder of its own."""
    layout = T.StructType([*schema.fields, T.StructField("part", T.StringType())])
    return spark.read.schema(layout).parquet(out_dir).where(F.col("part") == part).select(*schema.fieldNames())


CLEAN_FLIGHT_TABLE_SQL = """
WITH cleaned AS (
  SELECT * REPLACE (
    nullif(translate(trim(carrier, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS carrier,
    nullif(translate(trim(origin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS origin,
    nullif(translate(trim(dest, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS dest)
  FROM flights
)
SELECT DISTINCT * FROM cleaned
WHERE flight_date IS NOT NULL AND carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
"""
