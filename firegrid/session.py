"""Spark session settings used by the jobs, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (runtime partition coalescing, skew-join
# splitting and broadcast conversion), UTC dates, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Streaming aggregation state on local disk (RocksDB) instead of the executor heap: the
# cell-day state of the detection streams grows with the number of burning cell-days.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "firegrid", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``driver_memory`` only takes effect when this call starts the JVM (local mode runs
    every task inside the driver).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf.update(STREAMING_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory); a local
    session without either gets a fresh folder on the machine's disk. Jobs that
    keep streaming state or cut lineage write below it, so it must be storage that every
    executor and the driver can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # One machine: its own disk is shared by the driver and every task.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="firegrid-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example with SparkContext.setCheckpointDir)")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/firegrid/{job}/{uuid.uuid4().hex}"
