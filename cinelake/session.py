"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "cinelake", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  split_bytes: str = "256m", shuffle_bytes: str = "256m",
                  broadcast_bytes: str = "64m") -> SparkSession:
    """A session tuned for the catalog jobs.

    Adaptive execution re-plans joins at run time: a join side whose measured
    size is under ``broadcast_bytes`` is broadcast, larger sides stay
    sort-merge joins, and skewed partitions are split. Broadcasts chosen from
    file-size estimates before anything runs are switched off, so only sides
    whose size has been measured are ever broadcast (explicit hints on tables
    of a known bound still apply). Streaming state (one
    entry per title and feed) is kept in RocksDB, off the JVM heap, with
    changelog checkpointing so each micro-batch uploads only its changes.

    Input splits and post-shuffle partitions aim at ``split_bytes`` and
    ``shuffle_bytes``; adaptive execution starts from ``shuffle_partitions``
    (set it high on a large cluster, for example a few times the cores) and
    coalesces small partitions, so one setting serves small and huge inputs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.autoBroadcastJoinThreshold", "-1")
               .config("spark.sql.adaptive.autoBroadcastJoinThreshold", broadcast_bytes)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.files.maxPartitionBytes", split_bytes)
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", shuffle_bytes)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
                       "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system. Only a local-mode
    session without the setting gets a fresh folder of its own.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="cinelake-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared folder for one run's output."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/cinelake-{name}-{uuid.uuid4().hex}"


def table_path(root: str, table: str) -> str:
    """Path of a table stored as ``<root>/<table>.parquet``."""
    return os.path.join(root, f"{table}.parquet") if "://" not in root else f"{root.rstrip('/')}/{table}.parquet"
