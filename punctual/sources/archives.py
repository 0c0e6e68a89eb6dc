"""ZIP archive trees of monthly on-time CSV files.

An archive tree is a DataFrame with one row per file: `path`,
`modification_time`, `length` and `content` (the bytes), which is what
Spark's `binaryFile` source gives for a folder tree.  Decoding is the only
Python step: `mapInArrow` opens each archive on an executor, reads the one
CSV member named after the archive and emits its lines in Arrow batches of
bounded size.  Field splitting, typing and all counting then run as JVM
expressions and aggregations.

An archive cannot be split, so decode parallelism is the number of files;
the decoder streams the member line by line and never stages it on disk.
"""

from __future__ import annotations

import re

from pyspark import RDD
from pyspark.serializers import NoOpSerializer, PairDeserializer, UTF8Deserializer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions.archives import base_name, member_name, output_name, walk_order_key
from punctual.functions.rawcsv import csv_fields, field_count, fields_with_at_least, typed_flight_columns
from punctual.operators.indexing import with_global_index
from punctual.schema import MIN_RAW_FIELDS
from punctual.session import file_system

# Per-file outcome of decoding: the file is not a readable ZIP, the ZIP
# lacks the member named after it, or the member was read.
BAD_ARCHIVE = "bad_archive"
MISSING_MEMBER = "missing_member"
READ = "read"

LINES_SCHEMA = "path string, status string, line_no bigint, line string"


def scan_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every file below the folder `root`, recursively, whatever its name or
    size, as an archive tree.

    Spark's binary file source reads most of them in parallel.  It passes over
    empty files and over names starting with '_' or '.', so those come from
    `passed_over_files`."""
    files, folder = file_system(spark, root)
    top = files.makeQualified(folder).toString().rstrip("/")
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
        .where(~F.expr(f"substring(path, {len(top) + 1})").rlike(PASSED_OVER))
        .select(
            "path",
            F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
            "length",
            "content",
        )
    )
    return listed.unionByName(passed_over_files(spark, root))


# Paths below a root that Spark's file sources leave out: a file or folder
# whose name starts with '_' or '.', or one that is still being copied.
PASSED_OVER = r"/[._]|\._COPYING_(/|$)"


def passed_over_files(spark: SparkSession, root: str) -> DataFrame:
    """The files below `root` that Spark's binary file source does not list:
    empty ones and those that `PASSED_OVER` describes.

    The tree is listed through its Hadoop file system.  Contents are read on
    executors, when a task asks for them; each file with content takes about
    100 KB of the driver's memory, for the settings its stream carries."""
    sc = spark.sparkContext
    jvm, settings = sc._jvm, sc._jsc.hadoopConfiguration()
    files, folder = file_system(spark, root)
    skip = len(files.makeQualified(folder).toString().rstrip("/"))
    task = jvm.org.apache.hadoop.mapreduce.task.TaskAttemptContextImpl(
        settings, jvm.org.apache.hadoop.mapreduce.TaskAttemptID()
    )
    listing, streams = [], jvm.java.util.ArrayList()
    found = files.listFiles(folder, True)
    while found.hasNext():
        status = found.next()
        path, length = status.getPath(), status.getLen()
        name = path.toString()
        if length and not re.search(PASSED_OVER, name[skip:]):
            continue
        listing.append((name, status.getModificationTime(), length))
        if length:
            paths = sc._gateway.new_array(jvm.org.apache.hadoop.fs.Path, 1)
            lengths = sc._gateway.new_array(jvm.long, 1)
            paths[0], lengths[0] = path, length
            split = jvm.org.apache.hadoop.mapreduce.lib.input.CombineFileSplit(paths, lengths)
            streams.add(jvm.scala.Tuple2(name, jvm.org.apache.spark.input.PortableDataStream(split, task, 0)))
    rows = spark.createDataFrame(listing, "path string, modified long, length long").select(
        "path", F.timestamp_millis("modified").cast("timestamp_ntz").alias("modification_time"), "length"
    )
    empty = rows.where("length = 0").withColumn("content", F.lit(b""))
    if not streams.size():
        return empty
    read = RDD(
        sc._jsc.parallelizePairs(streams, streams.size()), sc, PairDeserializer(UTF8Deserializer(), NoOpSerializer())
    )
    contents = spark.createDataFrame(read, "path string, content binary")
    # The listing was made here, so the driver has room for it.
    return empty.unionByName(contents.join(F.broadcast(rows), "path"))


def archive_member_names(archives: DataFrame) -> DataFrame:
    """Each file's base name and the member name ingest looks for in it.
    Only paths are read, never the content."""
    return archives.select(
        "path", base_name("path").alias("base_name"), member_name("path").alias("member_name")
    )


def archive_output_index(archives: DataFrame) -> DataFrame:
    """Each file's zero-based position in depth-first walk order, with
    entries of a folder visited byte-wise by name, and the name of the
    compact output it would produce.  Unusable files keep their number."""
    indexed = with_global_index(
        archives.select("path", walk_order_key("path").alias("_walk")), ["_walk"], "walk_index"
    )
    return indexed.select("path", "walk_index", output_name("walk_index").alias("output_name"))


def archive_lines(
    archives: DataFrame,
    partitions: int | None = None,
    block_bytes: int = 4 << 20,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Decoded lines of every archive with a per-file status marker.

    Rows: `path`, `status` (set on the file's marker row only), `line_no`
    (physical line within the member) and `line`.  One marker row per file
    holds its status; a readable member then gives one row per non-empty
    line after its header.  The member is read in blocks of `block_bytes`,
    each becoming one Arrow batch, so memory stays bounded however large a
    member is, and numbering, stripping and filtering of lines are
    vectorised Arrow compute calls.  `partitions` spreads the archives over
    that many tasks first, by a hash of the path, when the scan itself
    yields too few tasks.  `carry` names string columns of `archives` whose
    values are copied onto every row of the file (for example its output
    name), so per-file attributes travel with the lines without a join.

    The decoder is a closure over the standard library and pyarrow only, so
    executors need nothing of this package installed to run it."""
    carry = tuple(carry)
    source = archives.select("path", "content", *carry)
    if partitions:
        source = source.repartition(partitions, "path")
    bad_archive, missing_member, read = BAD_ARCHIVE, MISSING_MEMBER, READ
    out_schema = LINES_SCHEMA + "".join(f", {c} string" for c in carry)

    def decode(batches):
        import io
        import zipfile

        import pyarrow as pa
        import pyarrow.compute as pc

        schema = pa.schema(
            [("path", pa.string()), ("status", pa.string()), ("line_no", pa.int64()), ("line", pa.string())]
            + [(c, pa.string()) for c in carry]
        )

        def marker(path, status, extra):
            return pa.RecordBatch.from_arrays(
                [pa.array([path], pa.string()), pa.array([status], pa.string()),
                 pa.nulls(1, pa.int64()), pa.nulls(1, pa.string())]
                + [pa.array([v], pa.string()) for v in extra],
                schema=schema,
            )

        def lines(path, extra, block, first_number):
            texts = pa.array(block.decode("utf-8", errors="replace").split("\n"), pa.string())
            numbers = pa.array(range(first_number, first_number + len(texts)), pa.int64())
            texts = pc.replace_substring_regex(texts, pattern="\r$", replacement="")
            keep = pc.and_(pc.greater(numbers, 1), pc.greater(pc.utf8_length(texts), 0))
            texts, numbers = texts.filter(keep), numbers.filter(keep)
            n = len(texts)
            batch = pa.RecordBatch.from_arrays(
                [pa.array([path] * n, pa.string()), pa.nulls(n, pa.string()), numbers, texts]
                + [pa.array([v] * n, pa.string()) for v in extra],
                schema=schema,
            )
            return batch, first_number + len(keep)

        for batch in batches:
            path_col = batch.column("path")
            content_col = batch.column("content")
            carried = [batch.column(c) for c in carry]
            for i in range(batch.num_rows):
                path = path_col[i].as_py()
                extra = [col[i].as_py() for col in carried]
                blob = content_col[i].as_py() or b""
                name = path.rsplit("/", 1)[-1].replace(".zip", ".csv")
                status = read
                try:
                    archive = zipfile.ZipFile(io.BytesIO(blob))
                    if name not in archive.namelist():
                        status = missing_member
                    else:
                        # Read the member through once, so a damaged archive
                        # (bad CRC, truncated data) is rejected before any of
                        # its lines are emitted.
                        with archive.open(name) as member:
                            while member.read(block_bytes):
                                pass
                except Exception:
                    status = bad_archive
                yield marker(path, status, extra)
                if status != read:
                    continue
                number = 1
                tail = b""
                with archive.open(name) as member:
                    while True:
                        chunk = member.read(block_bytes)
                        data = tail + chunk
                        if chunk:
                            cut = data.rfind(b"\n")
                            if cut < 0:
                                tail = data
                                continue
                            block, tail = data[:cut], data[cut + 1:]
                        elif data:
                            block, tail = data, b""
                        else:
                            break
                        out, number = lines(path, extra, block, number)
                        if out.num_rows:
                            yield out
                        if not chunk:
                            break

    return source.mapInArrow(decode, out_schema)


def _carried(lines: DataFrame) -> list[str]:
    return [c for c in lines.columns if c not in ("path", "status", "line_no", "line", "fields")]


def split_archive_lines(lines: DataFrame) -> DataFrame:
    """Decoded lines with each record split into its raw fields (`fields`,
    null on the per-file marker rows), the raw text dropped.  Persist this
    when both the records and the report are wanted, so each line is split
    once."""
    split = F.when(F.col("line").isNotNull(), csv_fields("line"))
    return lines.select("path", *_carried(lines), "status", "line_no", split.alias("fields"))


def archive_records(lines: DataFrame) -> DataFrame:
    """Typed flight records of the decoded (or already split) lines: one per
    record with at least 44 fields, with the archive's path (and any
    carried per-file columns); shorter records are skipped."""
    extra = _carried(lines)
    if "fields" in lines.columns:
        split = lines.where(F.size("fields") >= MIN_RAW_FIELDS)
    else:
        split = lines.where(F.col("line").isNotNull()).select(
            "path", *extra, fields_with_at_least("line", MIN_RAW_FIELDS).alias("fields")
        )
    return split.select("path", *typed_flight_columns("fields"), *extra)


def archive_report(lines: DataFrame) -> DataFrame:
    """One row per file: its status and how many records were kept and
    skipped as short.  A partial aggregate per task collapses each file's
    lines before the shuffle."""
    extra = _carried(lines)
    if "fields" in lines.columns:
        fields = F.when(F.col("fields").isNotNull(), field_count("fields"))
    else:
        fields = F.when(F.col("line").isNotNull(), field_count(csv_fields("line")))
    counted = lines.select("path", *extra, "status", fields.alias("_fields"))
    count = F.col("_fields")
    per_file = counted.groupBy("path", *extra).agg(
        F.max("status").alias("_decoded"),
        F.count_if(count >= MIN_RAW_FIELDS).alias("rows"),
        F.count_if(count < MIN_RAW_FIELDS).alias("short_rows"),
    )
    status = (
        F.when(F.col("_decoded") != READ, F.col("_decoded"))
        .when(F.col("rows") + F.col("short_rows") == 0, F.lit("empty"))
        .when(F.col("rows") == 0, F.lit("short_row"))
        .otherwise(F.lit("ok"))
    )
    return per_file.select("path", status.alias("status"), "rows", "short_rows", *extra)


# Reference SQL over an `ontime_archives` view.
ARCHIVE_MEMBER_NAME_SQL = """
SELECT path, string_split(path, '/')[-1] AS base_name,
       replace(string_split(path, '/')[-1], '.zip', '.csv') AS member_name
FROM ontime_archives
"""

ARCHIVE_OUTPUT_INDEX_SQL = """
SELECT path, walk_index, 'On_Time_Filtered_' || printf('%04d', walk_index) || '.csv' AS output_name
FROM (SELECT path, CAST(row_number() OVER (ORDER BY string_split(path, '/')) - 1 AS BIGINT) AS walk_index
      FROM ontime_archives)
ORDER BY walk_index
"""
