"""Reading the corpus tables, and writing intermediate results to the shared
folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.session import delete_path, scratch_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


# The folders that `stored` wrote, while their tables are in use.
FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written once to the shared folder and read back: later steps see
    the same rows whatever executors are lost, and nothing is computed twice."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    FOLDERS[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables that `stored` wrote and that no later step reads."""
    for table in tables:
        delete_path(table.sparkSession, FOLDERS.pop(table))


# Rows of a narrow table (a few numbers each) that are broadcast at most.
BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame) -> DataFrame:
    """`df`, a narrow stored table, marked for broadcasting if its counted
    rows allow it; joins with a longer one shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
