"""Exactly-once sinks for streaming results.

Keyed upserts: an aggregation in update mode emits, per micro-batch, the
new value of every key that changed.  `upsert_batches` writes each batch to
its own folder under `<path>/changes`, replacing that folder if the batch is
replayed after a failure, so a restart neither loses nor doubles anything.
Every few batches it also writes the whole table under `<path>/snapshots`.
`read_upserted` resolves the table from the newest snapshot and the batches
after it: for each key, the row of the latest batch that touched it.  A folder
is read only once it is complete, so a stop at any point leaves the table as
the last complete batch made it.  Keys compare null-equal.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctual.operators.ranking import ascending
from punctual.session import delete_path, folder_names, path_exists

# Batches between two snapshots, which bounds what a reader opens.
SNAPSHOT_BATCHES = 20


def complete_batches(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the batches that are completely written below `folder`."""
    names = [n for n in folder_names(spark, folder) if n.startswith("batch_id=")]
    return sorted(int(n.removeprefix("batch_id=")) for n in names if path_exists(spark, f"{folder}/{n}/_SUCCESS"))


def upsert_batches(
    path: str,
    key: Sequence[str],
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    snapshot_batches: int = SNAPSHOT_BATCHES,
) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function upserting each micro-batch's changed rows
    into the table at `path`.

    With `partition_by`, batches and snapshots have one folder per value, rows
    sorted by `cluster_by` within it, and lookups read only their folder.
    After each snapshot, the folders that this function wrote before the
    previous one are deleted; a reader that began earlier still finds its own."""
    root = path.rstrip("/")
    older: list[str] = []
    newer: list[str] = []

    def put(rows: DataFrame, folder: str) -> None:
        if partition_by:
            rows = rows.repartition(*partition_by).sortWithinPartitions(*ascending(*partition_by, *cluster_by))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(folder)
        newer.append(folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        put(batch, f"{root}/changes/batch_id={batch_id}")
        if (batch_id + 1) % snapshot_batches:
            return
        table = read_upserted(spark, root, batch.schema, key, batch_id)
        covered = newer.copy()
        newer.clear()
        put(table, f"{root}/snapshots/batch_id={batch_id}")
        for folder in older:
            delete_path(spark, folder)
        older[:] = covered

    return write


def read_upserted(
    spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str], last_batch: int | None = None
) -> DataFrame:
    """The current table: for each key, its latest upserted row.  With
    `last_batch`, the table after that batch, from an earlier snapshot."""
    root = path.rstrip("/")
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])

    def rows(kind: str, ids: list[int]) -> list[DataFrame]:
        folders = [f"{root}/{kind}/batch_id={i}" for i in ids]
        reader = spark.read.schema(full).option("basePath", f"{root}/{kind}")
        return [reader.parquet(*folders).select(*full.fieldNames())] if folders else []

    snapshots = [i for i in complete_batches(spark, f"{root}/snapshots") if last_batch is None or i < last_batch][-1:]
    since = snapshots[0] if snapshots else -1
    changes = complete_batches(spark, f"{root}/changes")
    changes = [i for i in changes if i > since and (last_batch is None or i <= last_batch)]
    parts = rows("snapshots", snapshots) + rows("changes", changes)
    if not parts:
        return spark.createDataFrame([], schema)
    values = [c for c in schema.fieldNames() if c not in key]
    latest = reduce(DataFrame.unionByName, parts).groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*schema.fieldNames())


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
