"""Dense zero-based row numbers in a global order, without a single task.

A window function with no partitioning would move every row to one task.
Instead the rows are range-partitioned on the order key and sorted inside
each partition; `monotonically_increasing_id` then carries the partition
number in its upper bits and the position inside the partition in its lower
33 bits.  Per-partition row counts (one row per partition, so their size is
bounded by the partition count) give each partition its starting offset,
which is broadcast back.

The numbered rows are checkpointed once (to the shared checkpoint folder),
so the counts and the numbering read the very same partitioning: two
separate range shuffles could sample different split points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def with_global_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "index",
    partitions: int | None = None,
) -> DataFrame:
    """Add `name`, the row's zero-based position in `order_by` order.

    The order key must be unique; otherwise rows that tie may swap numbers
    between runs."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    numbered = ranged.withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = numbered.select(
        "*",
        F.shiftright("_row_id", 33).alias("_part"),
        F.col("_row_id").bitwiseAND(F.lit(_LOW_BITS)).alias("_local"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_row_id", "_part", "_local", "_offset")
    )
