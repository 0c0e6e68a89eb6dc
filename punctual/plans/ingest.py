"""Archive ingest: from a tree of monthly ZIP archives to compact outputs.

Two layouts are written.

Compact outputs (`ingest_archives`, `resume_ingest`): one headerless
eleven-field CSV output per usable archive, named by the archive's walk
index, under `<out>/data/output_name=<name>/`, plus a manifest under
`<out>/_manifest/` with one status row per file.  An archive's output is
committed by its manifest row, written only after the output itself.
`ingest_archives` replaces all that is there.  `resume_ingest` keeps what is
committed for the tree as it is now: a row counts only while its file's path,
output name, modification time and length are unchanged, and the others are
withdrawn before any output is replaced.  Readers join outputs with manifest
rows, so a half-written or outdated output is never read.

Incremental table (`incremental_ingest`): Parquet keyed by archive path,
`<out>/data/archive_key=<sha-256 of path>/`, a manifest of every file
version ingested, and a high-water modification time under `<out>/_state/`.
A run reads only files modified after the high-water mark and replaces all
earlier rows of a rewritten path.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctual.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from punctual.session import checkpoint_root, path_exists
from punctual.sinks.reports import CSV_TEXT_OPTIONS
from punctual.sources.archives import (
    archive_lines,
    archive_output_index,
    archive_records,
    archive_report,
    split_archive_lines,
)

INGESTED_COLUMNS = ("path", *FLIGHT_COLUMNS)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("output_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("short_rows", T.LongType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
    ]
)

COMPACT_READ_SCHEMA = T.StructType(FLIGHT_SCHEMA.fields + [T.StructField("output_name", T.StringType())])

# Manifests of up to this many committed files are broadcast when outputs
# are read back (a few hundred bytes per row); the join is then map-side
# and prunes the output folders read to the committed ones.  Larger
# manifests are joined by shuffling.
BROADCAST_MANIFEST_ROWS = 1_000_000


def _committed_side(kept: DataFrame) -> DataFrame:
    """The committed-file side of a read-back join, broadcast when its
    counted size allows."""
    return F.broadcast(kept) if kept.count() <= BROADCAST_MANIFEST_ROWS else kept


def _data(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/data"


def _manifest(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/_manifest"


def committed_archives(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Manifest rows of the archives whose outputs are complete, or None
    before the first commit."""
    if not path_exists(spark, _manifest(out_dir)):
        return None
    return spark.read.schema(MANIFEST_SCHEMA).parquet(_manifest(out_dir))


def resume_ingest(
    archives: DataFrame,
    out_dir: str,
    select: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Ingest every archive not yet committed under `out_dir`, then return
    all committed records.

    `archives` is the whole tree (walk indexes are positions in it);
    `select` optionally limits this run to some of its files, leaving the
    rest for a later run.  Running it again after completion changes
    nothing, unless files were added, rewritten or removed.  Returns (path, eleven flight columns) of all committed
    archives."""
    spark = archives.sparkSession
    versions = _file_versions(archives)
    done = committed_archives(spark, out_dir)
    if done is not None:
        checkpoint_root(spark)
        valid = done.join(versions, _VERSION_COLUMNS, "left_semi").select(*MANIFEST_SCHEMA.fieldNames()).checkpoint()
        if valid.count() < done.count():
            valid.write.mode("overwrite").parquet(_manifest(out_dir))
        versions = versions.join(_committed_side(valid.select("path")), "path", "left_anti")
    pending = archives if select is None else archives.where(select)
    return _ingest(pending, versions, out_dir, partitions, "dynamic")


_VERSION_COLUMNS = ["path", "output_name", "modification_time", "length"]


def _file_versions(archives: DataFrame) -> DataFrame:
    """Each file's output name and what tells one version of it from the next."""
    checkpoint_root(archives.sparkSession)
    listing = archives.select("path", F.col("modification_time").cast("timestamp_ntz"), F.col("length").cast("long"))
    index = archive_output_index(archives).select("path", "output_name")
    return listing.join(index, "path").select(*_VERSION_COLUMNS).checkpoint()


def _ingest(
    archives: DataFrame, versions: DataFrame, out_dir: str, partitions: int | None, replaced: str
) -> DataFrame:
    """Write the outputs and then the manifest rows of the archives that
    `versions` names.  `replaced` is "dynamic" to replace their outputs only
    and "static" to replace all that are there."""
    # One row per file joins the file table, which is not shuffled for it.
    named = archives.join(_committed_side(versions.select("path", "output_name")), "path")
    lines = archive_lines(named, partitions=partitions, carry=("output_name",))
    lines = split_archive_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records = archive_records(lines)
        (
            records.select(*FLIGHT_COLUMNS, "output_name")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", replaced)
            .options(header=False, **CSV_TEXT_OPTIONS)
            .partitionBy("output_name")
            .csv(_data(out_dir))
        )
        report = archive_report(lines).join(versions, ["path", "output_name"])
        report.select(*MANIFEST_SCHEMA.fieldNames()).write.mode("append").parquet(_manifest(out_dir))
    finally:
        lines.unpersist()
    return read_ingested(archives.sparkSession, out_dir)


def ingest_archives(archives: DataFrame, out_dir: str, partitions: int | None = None) -> DataFrame:
    """Ingest a whole archive tree into `out_dir`, replacing what an earlier
    ingest left there: one compact output per usable archive and one manifest
    row per file.  Returns the ingested records with their archive's path."""
    versions = _file_versions(archives)
    archives.sparkSession.createDataFrame([], MANIFEST_SCHEMA).write.mode("overwrite").parquet(_manifest(out_dir))
    return _ingest(archives, versions, out_dir, partitions, "static")


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records of every committed archive, with the archive's path."""
    done = committed_archives(spark, out_dir)
    empty = spark.createDataFrame([], T.StructType([T.StructField("path", T.StringType())] + FLIGHT_SCHEMA.fields))
    if done is None or not path_exists(spark, _data(out_dir)):
        return empty
    data = spark.read.schema(COMPACT_READ_SCHEMA).options(header=False, multiLine=True, **CSV_TEXT_OPTIONS).csv(_data(out_dir))
    kept = _committed_side(done.where(F.col("rows") > 0).select("path", "output_name"))
    return data.join(kept, "output_name").select(*INGESTED_COLUMNS)


def ingest_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-file status report of the ingest under `out_dir`."""
    done = committed_archives(spark, out_dir)
    if done is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA).select("path", "status", "rows", "short_rows")
    return done.select("path", "status", "rows", "short_rows")


# --------------------------------------------------------------------------
# Incremental, path-keyed table

STATE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("high_water", T.TimestampNTZType()),
    ]
)

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("archive_key", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("short_rows", T.LongType()),
        T.StructField("run_id", T.StringType()),
    ]
)

TABLE_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType())] + FLIGHT_SCHEMA.fields + [T.StructField("archive_key", T.StringType())]
)


def _state(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/_state"


def high_water(spark: SparkSession, out_dir: str) -> datetime | None:
    """The newest modification time already ingested, or None."""
    if not path_exists(spark, _state(out_dir)):
        return None
    row = spark.read.schema(STATE_SCHEMA).parquet(_state(out_dir)).agg(F.max("high_water")).first()
    return row[0]


def incremental_ingest(
    archives: DataFrame,
    out_dir: str,
    until: str | datetime | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Ingest the archives modified after the table's high-water mark (and
    at or before `until`, when given), replacing all earlier rows of any
    path seen again, and advance the mark.  Returns the whole merged
    table: (path, eleven flight columns)."""
    spark = archives.sparkSession
    mark = high_water(spark, out_dir)
    ts_type = archives.schema["modification_time"].dataType
    fresh = archives
    if mark is not None:
        fresh = fresh.where(F.col("modification_time") > F.lit(mark).cast(ts_type))
    if until is not None:
        fresh = fresh.where(F.col("modification_time") <= F.lit(until).cast(ts_type))
    fresh = fresh.withColumn("archive_key", F.sha2("path", 256))
    run_id = uuid.uuid4().hex

    versions = fresh.select("path", "archive_key", F.col("modification_time").cast("timestamp_ntz"))
    lines = archive_lines(fresh, partitions=partitions)
    lines = split_archive_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records = archive_records(lines).withColumn("archive_key", F.sha2("path", 256))
        (
            records.select(*TABLE_SCHEMA.fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("archive_key")
            .parquet(_data(out_dir))
        )
        report = archive_report(lines).join(versions, "path").withColumn("run_id", F.lit(run_id))
        report.select(*VERSION_SCHEMA.fieldNames()).write.mode("append").parquet(_manifest(out_dir))
        newest = versions.agg(F.max("modification_time")).first()[0]
    finally:
        lines.unpersist()

    if until is not None:
        newest = F.lit(until).cast("timestamp_ntz")
    else:
        newest = F.lit(newest if newest is not None else mark).cast("timestamp_ntz")
    spark.range(1).select(
        F.lit(run_id).alias("run_id"),
        F.localtimestamp().alias("finished_at"),
        newest.alias("high_water"),
    ).write.mode("append").parquet(_state(out_dir))
    return read_incremental(spark, out_dir)


def read_incremental(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged table: for every path, the rows of its latest version."""
    empty = spark.createDataFrame([], TABLE_SCHEMA).select(*INGESTED_COLUMNS)
    if not path_exists(spark, _manifest(out_dir)) or not path_exists(spark, _data(out_dir)):
        return empty
    versions = spark.read.schema(VERSION_SCHEMA).parquet(_manifest(out_dir))
    latest = (
        versions.groupBy("archive_key")
        .agg(F.max_by("rows", F.struct("modification_time", "run_id")).alias("rows"))
        .where(F.col("rows") > 0)
        .select("archive_key")
    )
    data = spark.read.schema(TABLE_SCHEMA).parquet(_data(out_dir))
    return data.join(_committed_side(latest), "archive_key", "left_semi").select(*INGESTED_COLUMNS)
