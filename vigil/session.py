"""Session settings the jobs rely on, and where jobs keep durable scratch data."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job expects. Timestamps are instants rendered in UTC (hours,
# months and ISO text are UTC by definition of the data); AQE re-plans joins and
# splits skewed partitions from runtime statistics.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # JSON text may repeat a key; like JSON.parse, the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


# Streaming state (deduplication keys, per-campaign counts, per-person scores) grows with the data; RocksDB keeps
# it off the JVM heap on local disk, and changelog checkpointing uploads only what changed per micro-batch.
STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def prepare_streaming(spark: SparkSession) -> SparkSession:
    """Job settings plus the state-store settings for new streaming queries (existing checkpoints keep theirs)."""
    prepare(spark)
    for key, value in STREAM_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs depend on."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def durable_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local-mode session without either gets a fresh private folder; a
    cluster session must name a shared one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        root = tempfile.mkdtemp(prefix="vigil-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the durable root for one run."""
    return f"{durable_root(spark)}/vigil/{purpose}/{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Location of one table inside a table folder (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def sizing_conf(input_bytes: int, target_partition_bytes: int = 256 << 20, cores: int | None = None) -> dict[str, str]:
    """Settings that keep shuffle and scan partitions near ``target_partition_bytes`` for a given input size.

    The initial shuffle partition count covers the input at the target size
    (at least two waves of ``cores`` when given); AQE then coalesces small
    partitions and splits skewed ones at run time. Apply at session build time
    or with ``spark.conf.set`` before a job.
    """
    partitions = max(1, -(-int(input_bytes) // target_partition_bytes))
    if cores:
        partitions = max(partitions, 2 * cores)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }
