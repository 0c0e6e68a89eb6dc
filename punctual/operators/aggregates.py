"""Grouped aggregations over flight rows.

All of them are single `groupBy().agg()` plans, so Spark computes partial
aggregates map-side before the shuffle: a hot key (one origin or carrier
holding a large share of all rows) is reduced to one partial row per task
before it moves, and the shuffle carries at most (tasks x groups) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.schema import FLIGHT_COLUMNS


def endpoints(flights: DataFrame, *keep: str | Column) -> DataFrame:
    """One row per flight endpoint: the origin and the destination of each
    flight become two `airport` rows, so a flight from an airport to itself
    yields two rows for it.  A null code stays as a null airport."""
    return flights.select(*keep, F.explode(F.array("origin", "dest")).alias("airport"))


def endpoint_counts(flights: DataFrame, *by: str) -> DataFrame:
    """Departures plus arrivals per airport (and any extra key columns),
    reading the table once.  Nulls are not counted, so a null airport has
    count 0."""
    return endpoints(flights, *by).groupBy(*by, "airport").agg(F.count("airport").alias("flights"))


def role_counts(flights: DataFrame) -> DataFrame:
    """Flights per airport counted separately as origin and as destination,
    in one scan: each row contributes an ('origin', origin) and a
    ('dest', dest) pair."""
    pairs = flights.select(
        F.explode(
            F.array(
                F.struct(F.lit("origin").alias("role"), F.col("origin").alias("airport")),
                F.struct(F.lit("dest").alias("role"), F.col("dest").alias("airport")),
            )
        ).alias("p")
    ).select("p.role", "p.airport")
    return pairs.groupBy("role", "airport").agg(F.count("airport").alias("flights"))


def mean_delay(
    rows: DataFrame,
    by: Sequence[str | Column],
    measure: str,
    with_count: bool = False,
) -> DataFrame:
    """Unweighted, unrounded mean of a delay per group.  Nulls are ignored,
    a group whose delays are all null keeps a null mean, and null keys form
    their own groups.  `with_count` adds the group's row count."""
    aggs = [F.count(F.lit(1)).alias("flights")] if with_count else []
    aggs.append(F.avg(measure).alias("avg_delay"))
    return rows.groupBy(*by).agg(*aggs)


def copies(flights: DataFrame, columns: Sequence[str] = FLIGHT_COLUMNS) -> DataFrame:
    """One row per distinct record with the number of input rows equal to it;
    nulls compare equal, doubles by value."""
    return flights.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Row count and null count per column, from a single aggregation pass;
    the one-row result is turned into one row per column with `stack`."""
    columns = list(columns or df.columns)
    one = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(columns))
    return one.select(
        F.expr(f"stack({len(columns)}, {pairs}) as (column_name, nulls)"), "rows"
    ).select("column_name", "rows", "nulls")


def flag_rates(flights: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows, cancelled and diverted counts and their rates per group.  A flag
    counts when it equals 1; a null flag counts in neither."""
    return (
        flights.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("cancelled") == 1.0).alias("cancelled"),
            F.count_if(F.col("diverted") == 1.0).alias("diverted"),
        )
        .withColumn("cancel_rate", F.col("cancelled") / F.col("flights"))
        .withColumn("divert_rate", F.col("diverted") / F.col("flights"))
    )
