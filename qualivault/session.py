"""Spark session defaults and the shared working folder.

Jobs that persist intermediate state (vault tables, trained models, stream
checkpoints) keep it below the folder the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local folder unless
that is what the setting points at.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.ui.enabled": "false",
}


# Settings for a large cluster reading the full feeds (hundreds of TB): a high
# initial shuffle width that adaptive execution coalesces to ~256 MB
# partitions, splits of hot partitions in joins, and 256 MB input splits so
# each task's share of the largest feed (sensor readings) fits its memory.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # the state of a stream holds every reading: keep it on disk
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "qualivault", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for persisted job state.

    Read from ``spark.checkpoint.dir``.  Only a single-machine (``local``)
    session without the setting gets a folder of its own under the system's
    temporary folder; a cluster session must name a folder every executor can
    reach.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        # one machine: a stable folder, so trained models are reused across processes
        folder = os.path.join(tempfile.gettempdir(), f"qualivault-shared-{os.getuid()}")
        os.makedirs(folder, exist_ok=True)
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")
