"""Streaming jobs over the tables of a data folder.

Each job reads its input table as a file stream, runs the streaming query
with an `availableNow` trigger (all data present, in micro-batches, then
stop) against a checkpoint below the session's shared checkpoint folder,
and returns the resulting table as read back from the sink.  Started again
on the same checkpoint, a job resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from punctual.session import scratch_path
from punctual.sources.tables import table_stream_path
from punctual.streaming import queries as Q
from punctual.streaming.ingest import ingest_archive_stream
from punctual.streaming.sinks import read_upserted, run_available, upsert_batches

TRAFFIC_SCHEMA = T.StructType([T.StructField("airport", T.StringType()), T.StructField("flights", T.LongType())])
CARRIER_SCHEMA = T.StructType([T.StructField("carrier", T.StringType()), T.StructField("avg_delay", T.DoubleType())])
WEEKDAY_SCHEMA = T.StructType([T.StructField("weekday", T.StringType()), T.StructField("avg_delay", T.DoubleType())])
ORIGIN_CARRIER_SCHEMA = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("avg_delay", T.DoubleType()),
    ]
)
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("flight_date", T.DateType()),
        T.StructField("airport", T.StringType()),
        T.StructField("flights", T.LongType()),
    ]
)


def run_upsert_aggregate(
    result: DataFrame,
    out_dir: str,
    schema: T.StructType,
    key: list[str],
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Run a streaming aggregate in update mode into a keyed upsert table
    below `out_dir` and return the table's current state."""
    table = f"{out_dir}/table"
    sink = upsert_batches(table, key, partition_by, cluster_by)
    run_available(result.writeStream.outputMode("update").foreachBatch(sink), f"{out_dir}/checkpoint")
    return read_upserted(result.sparkSession, table, schema, key)


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.flight_stream(spark, table_stream_path(data_dir, "flights"))


def streaming_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport traffic kept up to date from a stream of flight records."""
    out = scratch_path(spark, "streaming_airport_traffic")
    return run_upsert_aggregate(Q.airport_traffic(_flights(spark, data_dir)), out, TRAFFIC_SCHEMA, ["airport"])


def streaming_carrier_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier mean arrival delay kept up to date from a stream of flight records."""
    out = scratch_path(spark, "streaming_carrier_arrival_delay")
    return run_upsert_aggregate(
        Q.carrier_arrival_delay(_flights(spark, data_dir)), out, CARRIER_SCHEMA, ["carrier"]
    )


def streaming_weekday_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday mean arrival delay kept up to date from a stream of flight records."""
    out = scratch_path(spark, "streaming_weekday_arrival_delay")
    return run_upsert_aggregate(
        Q.weekday_arrival_delay(_flights(spark, data_dir)), out, WEEKDAY_SCHEMA, ["weekday"]
    )


def streaming_keyed_carriers_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers by origin upserted into a keyed table from a stream of flight records."""
    out = scratch_path(spark, "streaming_keyed_carriers_by_origin")
    return run_keyed_aggregate(Q.carriers_by_origin(_flights(spark, data_dir)), out)


def run_keyed_aggregate(result: DataFrame, out_dir: str) -> DataFrame:
    """Run a streaming per-origin, per-carrier aggregate in update mode,
    upserting changed keys into a keyed table partitioned by origin, and
    return the table."""
    return run_upsert_aggregate(
        result, out_dir, ORIGIN_CARRIER_SCHEMA, ["origin", "carrier"], ["origin"], ["avg_delay", "carrier"]
    )


def streaming_daily_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily airport traffic kept up to date from a stream, late rows updating earlier days."""
    out = scratch_path(spark, "streaming_daily_airport_traffic")
    return run_upsert_aggregate(
        Q.daily_airport_traffic(_flights(spark, data_dir)), out, DAILY_SCHEMA, ["flight_date", "airport"]
    )


def traffic_without_late_flights(flights: DataFrame, out_dir: str, delay: str = "30 days") -> DataFrame:
    """Daily airport traffic of a flight stream with a watermark; records too
    far behind the newest date seen are dropped instead of reopening closed
    days.  Run again on the same `out_dir` as more flights arrive."""
    return run_upsert_aggregate(
        Q.watermarked_daily_traffic(flights, delay), out_dir, DAILY_SCHEMA, ["flight_date", "airport"]
    )


def streaming_raw_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of streamed raw lines, through the exactly-once file
    sink."""
    out = scratch_path(spark, "streaming_raw_lines_ingest")
    typed = Q.typed_lines(Q.line_stream(spark, table_stream_path(data_dir, "ontime_lines")))
    writer = typed.writeStream.format("parquet").option("path", f"{out}/data")
    run_available(writer, f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/data")


def streaming_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive files streamed from the archive table; each file is decoded
    in exactly one committed micro-batch."""
    out = scratch_path(spark, "streaming_archive_ingest")
    files = spark.readStream.schema(
        "path string, modification_time timestamp_ntz, length bigint, content binary"
    ).parquet(table_stream_path(data_dir, "ontime_archives"))
    return ingest_archive_stream(files, out)


