"""Spark session defaults and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
# State store for streaming state: RocksDB keeps large vocabularies off the JVM heap and writes
# only the keys a micro-batch touched (with changelog checkpointing).
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str | None = None,
    app_name: str = "logtally",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings the jobs assume.

    UTC session time (all stored times are UTC), adaptive execution with skew-join handling and
    partition coalescing, Arrow for pandas exchange, the RocksDB state store, and the UI off.
    ``checkpoint_dir`` is only applied when the cluster has not named one already.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_DIR_CONF, None):
        spark.conf.set(CHECKPOINT_DIR_CONF, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep streaming checkpoints and intermediate tables there because every executor and a
    restarted driver can reach it; a machine-local folder would not survive a lost executor. Only
    a session in local mode gets a new temporary folder where none is named.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
