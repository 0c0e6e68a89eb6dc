"""Ingest jobs over the raw tables of a data folder.

`ontime_archives` holds one row per file of an archive tree (path,
modification time, length, content), as Spark's binary file source lists
it; `ontime_lines` holds raw CSV text lines with their path and line
number.  Jobs that write outputs do so below the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.plans import ingest as I
from punctual.plans.chain import archives_to_ranking as chain
from punctual.plans.cleaning import clean_flights
from punctual.plans.revisions import carrier_delay_revisions as revisions
from punctual.plans.yearly import yearly_reports
from punctual.session import scratch_path
from punctual.sinks.compact import read_compact, write_compact
from punctual.sinks.partitioned import read_by_month, write_by_month
from punctual.sources import archives as AR
from punctual.sources import raw as R
from punctual.sources.tables import read_flights, read_table

# Archives modified after this time arrived after the previous run.
DEFAULT_CUTOFF = "2009-01-01 00:00:00"


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ontime_archives")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ontime_lines")


def _decode_partitions(spark: SparkSession, archives: DataFrame) -> int | None:
    """Spread the archives over more tasks only when the scan yields fewer
    tasks than the session's shuffle partitions (an archive table stored in
    a few row groups); a large tree already scans in many tasks, and
    spreading it would move every compressed byte once more."""
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return wanted if archives.rdd.getNumPartitions() < wanted else None


def archive_member_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV member name each file of the archive tree is expected to hold."""
    return AR.archive_member_names(_archives(spark, data_dir))


def archive_output_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file of the archive tree numbered in walk order, with its compact output name."""
    return AR.archive_output_index(_archives(spark, data_dir))


def archive_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file ingest outcome of the archive tree: status, records kept and short records skipped."""
    archives = _archives(spark, data_dir)
    lines = AR.archive_lines(archives, partitions=_decode_partitions(spark, archives))
    return AR.archive_report(lines)


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archive tree into compact outputs and return the records
    read back from them."""
    out = scratch_path(spark, "archive_ingest")
    archives = _archives(spark, data_dir)
    return I.ingest_archives(archives, out, partitions=_decode_partitions(spark, archives))


def ingest_folder(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Ingest a folder tree of ZIP archives into compact outputs below `output`."""
    return I.ingest_archives(AR.scan_archives(spark, data_dir), output or scratch_path(spark, "ingest_folder"))


def archive_ingest_incremental(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Load the archives up to `cutoff` as the earlier state, then ingest
    only what arrived after it and return the merged table."""
    out = scratch_path(spark, "archive_ingest_incremental")
    archives = _archives(spark, data_dir)
    partitions = _decode_partitions(spark, archives)
    I.incremental_ingest(archives, out, until=cutoff, partitions=partitions)
    return I.incremental_ingest(archives, out, partitions=partitions)


def raw_field_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven wanted fields of every raw data line as untyped text, with the line's field
    count."""
    return R.raw_field_projection(_lines(spark, data_dir))


def raw_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight records of the raw CSV lines, one per data line."""
    return R.raw_lines_ingest(_lines(spark, data_dir))


def raw_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every data line; lines that fail go to a quarantine table, the
    others are typed and stored beside it."""
    out = scratch_path(spark, "raw_record_validation")
    statuses, records = R.validated_ingest(_lines(spark, data_dir), f"{out}/quarantine")
    records.write.parquet(f"{out}/records")
    return statuses


def compact_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight table written as headerless compact CSV and read back with the fixed schema."""
    out = scratch_path(spark, "compact")
    write_compact(read_flights(spark, data_dir), out)
    return read_compact(spark, out)


def flights_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight table stored as month-partitioned Parquet and read back with its month."""
    out = scratch_path(spark, "flights_by_month")
    write_by_month(read_flights(spark, data_dir), out)
    return read_by_month(spark, out)


def archives_to_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain from the archive tree to the published reports and keyed tables."""
    out = scratch_path(spark, "archives_to_ranking")
    archives = _archives(spark, data_dir)
    return chain(archives, out, partitions=_decode_partitions(spark, archives))


def clean_flight_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the clean flight table and the quarantined records below `output`."""
    return clean_flights(read_flights(spark, data_dir), output or scratch_path(spark, "clean_flights"))


def yearly_report_from_archives(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Turn a folder tree of ZIP archives into yearly CSV reports below `output`."""
    return yearly_reports(AR.scan_archives(spark, data_dir), output or scratch_path(spark, "yearly_reports"))


def carrier_delay_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each archive that arrived revised the carriers' monthly mean arrival delay."""
    archives = _archives(spark, data_dir)
    return revisions(archives, partitions=_decode_partitions(spark, archives))
