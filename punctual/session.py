"""Session settings the jobs rely on, and shared scratch locations.

Jobs that publish files or cut lineage write below the folder the cluster
names in `spark.checkpoint.dir`, which must be shared storage visible to
every executor.  Only in local mode, where one machine runs all tasks, does an
unset folder mean a temporary one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings recommended for the jobs: adaptive execution (coalesces small
# shuffle partitions, splits skewed ones), UTC session time, no Spark UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    In local mode (one machine, so its disk is shared by every task) an
    unset folder is replaced by a fresh temporary one; on a cluster an
    unset folder is an error."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or an object store) that every executor can reach"
            )
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="punctual-checkpoints-"))
        root = sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/punctual/{purpose}-{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """A path's own Hadoop file system, and the path as one of it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, hadoop_path = file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if there is no such folder."""
    fs, hadoop_path = file_system(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote."""
    fs, hadoop_path = file_system(spark, path)
    fs.delete(hadoop_path, True)


def sizing_conf(
    total_cores: int,
    input_bytes: int | None = None,
    partition_bytes: int = 256 << 20,
) -> dict[str, str]:
    """Session settings sized for a cluster and an input volume.

    Scan tasks read about `partition_bytes` each.  Shuffles start with one
    partition per `partition_bytes` of input and at least two per core, so
    that one of whole rows fits too.  Adaptive execution then coalesces small
    partitions and splits skewed ones.  Arrow batches are capped by bytes as
    well as rows, since one archive row can hold many megabytes."""
    by_volume = (input_bytes // partition_bytes) if input_bytes else 0
    partitions = max(2 * total_cores, by_volume)
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
    }
