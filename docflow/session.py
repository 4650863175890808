"""Session-level helpers: shared work folders and the Hadoop file system.

Intermediate data that must survive the loss of an executor (checkpoints,
staged part files, collections written by a job) lives under the folder the
cluster names in ``spark.checkpoint.dir``. Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Settings recommended for large clusters (about 100 TB of ratings and tags):
# adaptive execution re-plans joins from runtime sizes, coalesces small shuffle
# partitions and splits skewed ones (the hot movie holds about a tenth of the
# ratings); streaming state lives in RocksDB instead of executor memory.
LARGE_CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir`` when set.

    Without it, the SparkContext's checkpoint folder is used, and failing
    that a folder inside the session's warehouse directory, which clusters
    keep on shared storage. A machine-local temporary folder is never used.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; configure a shared folder for job state")
        root = warehouse.rstrip("/") + "/_docflow_state"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``sc.setCheckpointDir`` follow the configured checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder, unique to this call, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/docflow/{purpose}/{uuid.uuid4().hex}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem serving ``path`` and its Path object."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))
