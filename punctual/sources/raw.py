"""Raw wide on-time CSV lines: projection, typing and validation.

Input is a DataFrame of text lines with `path`, `line_no` (1-based within
its file) and `line`.  Line 1 of every file is a header and is dropped
unchecked.  Field splitting and typing are JVM expressions
(`punctual.functions.rawcsv`), so a line is parsed once, inside whole-stage
code generation, in whatever task holds it; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions.rawcsv import (
    checked_text_columns,
    csv_fields,
    field_count,
    has_bad_value,
    raw_text_columns,
    typed_flight_columns,
)
from punctual.operators.selection import where_computed
from punctual.schema import MIN_RAW_FIELDS


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of raw CSV files as (path, line) rows, each file's header
    line dropped.

    Spark's CSV reader drops the header of every file, also when a large
    file is split across tasks; a separator and quote that never occur make
    each physical line one untouched text value, which the JVM-side field
    splitter then parses.  These rows carry no line number."""
    return (
        spark.read.schema("line string")
        .options(
            header=True,
            sep="\u0001",
            quote="\u0000",
            escape="\u0000",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            nullValue="\u0002",
            emptyValue="",
        )
        .csv(path)
        .select(F.input_file_name().alias("path"), "line")
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line after each file's header line.  Rows without a `line_no`
    column are taken to be data lines already."""
    if "line_no" not in lines.columns:
        return lines.withColumn("line_no", F.lit(None).cast("bigint"))
    return lines.where(F.col("line_no") > 1)


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their fields split (`fields`) and counted."""
    split = data_lines(lines).select("path", "line_no", "line", csv_fields("line").alias("fields"))
    return split.withColumn("field_count", field_count("fields"))


def raw_field_projection(lines: DataFrame) -> DataFrame:
    """The eleven wanted fields of every data line as untyped text, by fixed
    position: empty fields stay empty strings, positions past the end of the
    line are null.  `field_count` is the line's number of fields."""
    split = split_lines(lines)
    return split.select("path", "line_no", *raw_text_columns("fields"), "field_count")


def raw_lines_ingest(lines: DataFrame) -> DataFrame:
    """Typed eleven-column flight records, one per data line.  Short lines
    give nulls for the missing positions; extra fields are ignored."""
    split = split_lines(lines)
    return split.select("path", "line_no", *typed_flight_columns("fields"))


def raw_record_validation(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Shape and value check of every data line.

    status is 'short_row' below the minimum field count, else 'bad_value'
    when a date, time, delay or flag field is non-empty but unparsable, else
    'ok'.  `keep_text` also returns the line and its split fields."""
    split = split_lines(lines)
    staged = split.select("*", *checked_text_columns("fields"))
    status = (
        F.when(F.col("field_count") < MIN_RAW_FIELDS, F.lit("short_row"))
        .when(has_bad_value(), F.lit("bad_value"))
        .otherwise(F.lit("ok"))
    )
    cols = ["path", "line_no", "field_count", status.alias("status")]
    if keep_text:
        cols += ["line", "fields"]
    return staged.select(*cols)


def validated_ingest(lines: DataFrame, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Split lines into typed records of valid lines and a quarantine table.

    Lines that are not 'ok' are written, with their text and status, to
    `quarantine_path` (replaced as a whole).  Returns the per-line statuses
    and the typed records of the valid lines only."""
    checked = raw_record_validation(lines, keep_text=True)
    (
        where_computed(checked, lambda row: row["status"] != "ok")
        .select("path", "line_no", "field_count", "status", "line")
        .write.mode("overwrite")
        .parquet(quarantine_path)
    )
    valid = where_computed(checked.select("path", "line_no", "status", "fields"), lambda row: row["status"] == "ok")
    records = valid.select("path", "line_no", *typed_flight_columns("fields"))
    return checked.select("path", "line_no", "field_count", "status"), records


# --------------------------------------------------------------------------
# Reference SQL over an `ontime_lines` view, stating the same results.

_SPLIT_SQL = """
  SELECT path, line_no,
         regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1) AS f
  FROM ontime_lines WHERE line_no > 1
"""


def _unquoted_sql(position: int) -> str:
    item = f"f[{position + 1}]"
    return (
        f"CASE WHEN {item} LIKE '\"%\"' THEN replace({item}[2:-2], '\"\"', '\"') ELSE {item} END"
    )


def _typed_sql(position: int, kind: str) -> str:
    text = _unquoted_sql(position)
    if kind == "date":
        return f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END"
    if kind == "int":
        return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"
    if kind == "decimal":
        return f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({text} AS DOUBLE) END"
    return f"NULLIF({text}, '')"


def _raw_sql() -> tuple[str, str, str]:
    from punctual.schema import FLIGHT_COLUMNS, RAW_KINDS, RAW_POSITIONS

    text_cols = ",\n  ".join(f"{_unquoted_sql(p)} AS {n}" for n, p in zip(FLIGHT_COLUMNS, RAW_POSITIONS))
    typed_cols = ",\n  ".join(
        f"{_typed_sql(p, k)} AS {n}" for n, p, k in zip(FLIGHT_COLUMNS, RAW_POSITIONS, RAW_KINDS)
    )
    bad = " OR ".join(
        f"({_unquoted_sql(p)} <> '' AND {_typed_sql(p, k)} IS NULL)"
        for p, k in zip(RAW_POSITIONS, RAW_KINDS)
        if k != "text"
    )
    projection = f"SELECT path, line_no,\n  {text_cols},\n  CAST(len(f) AS INTEGER) AS field_count\nFROM ({_SPLIT_SQL})"
    typed = f"SELECT path, line_no,\n  {typed_cols}\nFROM ({_SPLIT_SQL})"
    validation = (
        f"SELECT path, line_no, CAST(len(f) AS INTEGER) AS field_count,\n"
        f"  CASE WHEN len(f) < 44 THEN 'short_row' WHEN coalesce({bad}, false) THEN 'bad_value' ELSE 'ok' END AS status\n"
        f"FROM ({_SPLIT_SQL})"
    )
    return projection, typed, validation


RAW_FIELD_PROJECTION_SQL, RAW_LINES_INGEST_SQL, RAW_RECORD_VALIDATION_SQL = _raw_sql()
