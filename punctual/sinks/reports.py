"""Single-file CSV reports with a header row, rows in ranking order.

A report is a small ranking (one row per airport, carrier or weekday), so
gathering it into one task to write one sorted file is cheap; the analysis
itself stays distributed up to its final aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV settings that keep text exactly: doubled quotes inside quoted fields,
# no trimming of leading or trailing spaces on write or read, and one line
# separator, so that no other line break inside text is taken for it.
CSV_TEXT_OPTIONS = {
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}


def write_report(
    df: DataFrame, path: str, order_by: Sequence[Column | str], mode: str = "errorifexists"
) -> None:
    """Write `df` as exactly one CSV file with a header, sorted by `order_by`.
    By default fails, writing nothing, when `path` already exists; `mode`
    takes Spark's other save modes ("overwrite", "ignore")."""
    (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .write.mode(mode)
        .options(header=True, **CSV_TEXT_OPTIONS)
        .csv(path)
    )


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report back, in file order, with its fixed schema."""
    return spark.read.schema(schema).options(header=True, multiLine=True, **CSV_TEXT_OPTIONS).csv(path)
