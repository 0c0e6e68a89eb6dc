"""Continuous archive ingest.

Files landing anywhere in a watched folder tree (or rows of an archive
table read as a stream) are decoded micro-batch by micro-batch.  Each batch
writes its typed records and one status row per file to folders named by
the batch id, replaced if the batch is replayed after a failure; the
stream's checkpoint records which files each committed batch consumed, so
a restart neither loses nor repeats a file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from punctual.schema import FLIGHT_SCHEMA
from punctual.session import path_exists
from punctual.sources import archives as AR
from punctual.streaming.sinks import run_available

RECORD_SCHEMA = T.StructType([T.StructField("path", T.StringType())] + FLIGHT_SCHEMA.fields)
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("short_rows", T.LongType()),
    ]
)


def archive_batches(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function ingesting one micro-batch of archive files."""
    root = out_dir.rstrip("/")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        lines = AR.split_archive_lines(AR.archive_lines(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            AR.archive_records(lines).write.mode("overwrite").parquet(f"{root}/records/batch_id={batch_id}")
            AR.archive_report(lines).write.mode("overwrite").parquet(f"{root}/report/batch_id={batch_id}")
        finally:
            lines.unpersist()

    return ingest


def ingest_archive_stream(files: DataFrame, out_dir: str) -> DataFrame:
    """Run the archive stream over everything available now, then return
    all records ingested so far (this run and earlier ones)."""
    writer = files.writeStream.foreachBatch(archive_batches(out_dir))
    run_available(writer, f"{out_dir.rstrip('/')}/checkpoint")
    return streamed_records(files.sparkSession, out_dir)


def streamed_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed records of every committed batch, with the archive's path."""
    path = f"{out_dir.rstrip('/')}/records"
    if not path_exists(spark, path):
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).parquet(path).select(*RECORD_SCHEMA.fieldNames())


def streamed_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """One status row per file ingested by the stream."""
    path = f"{out_dir.rstrip('/')}/report"
    if not path_exists(spark, path):
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).parquet(path).select(*REPORT_SCHEMA.fieldNames())
