"""Keyed result tables: partitioned by a key, clustered within it.

Rows are stored under one folder per partition-key value and sorted by the
clustering columns inside it, so a lookup of one key reads one folder
(partition pruning) and finds its rows already in order.  Publishing
replaces the whole table, so keys absent from the new result disappear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from punctual.operators.ranking import ascending, top_k


def write_keyed(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    cluster_by: Sequence[str],
    fmt: str = "parquet",
) -> None:
    """Replace the table at `path` with `df`, one folder per partition key,
    rows ascending by the clustering columns (nulls last) within it.

    Each key's rows are brought to one task so each key folder gets one
    sorted file; result tables hold one row per ranked entity, so a key's
    share stays small even when its flights are not."""
    (
        df.repartition(*[F.col(c) for c in partition_by])
        .sortWithinPartitions(*ascending(*partition_by, *cluster_by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def read_keyed(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a keyed table with its schema (partition values stay text, never
    inferred), columns in schema order."""
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())


def lookup(
    spark: SparkSession,
    path: str,
    schema: StructType,
    order_by: Sequence,
    k: int | None = None,
    **key: str,
) -> DataFrame:
    """Rows of one key value, best first, with a 1-based rank.

    The key's equality filters reach the file listing as partition filters,
    so only that key's folder is read."""
    table = read_keyed(spark, path, schema)
    for column, value in key.items():
        table = table.where(F.col(column) == F.lit(value))
    if k is None:
        from pyspark.sql import Window

        return table.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    return top_k(table, order_by, k)
