"""Session construction and the shared working folder.

Jobs that must cut lineage or stage intermediate tables write them under the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared by
every executor, so work written there survives the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less arithmetic, adaptive execution with
# skew splitting, partition coalescing so small scales do not pay for the
# cluster-sized shuffle partition count, and off-heap streaming state.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.ui.enabled": "false",
    # Streaming aggregations keep one state row per appointment with no
    # watermark (late claims are never dropped); RocksDB keeps that state off
    # the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Stream joins keep their state in one store a partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def build_session(
    master: str | None = None,
    app_name: str = "attendlens",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error where the session names none.

    Only the deployment knows which storage all executors share, so no folder
    is guessed.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if configured and current is None:
        context.setCheckpointDir(configured)
    root = configured or current
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A fresh folder path under the shared checkpoint root for one run's tables."""
    run_id = uuid.uuid4().hex[:12]
    return "/".join([_checkpoint_root(spark), "attendlens", *parts, run_id])


def publish_folder(spark: SparkSession, table: str) -> str:
    """Where the current version of a published table is found unless a job names another folder.

    That is below ``spark.attendlens.publish.dir`` or else the warehouse, not
    below the checkpoint folder, which may be emptied between runs.
    """
    root = spark.conf.get("spark.attendlens.publish.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return "/".join([root.rstrip("/"), "attendlens", table])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    return _checkpoint_root(spark)
