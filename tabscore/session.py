"""Session helpers: a tuned builder and the shared work folder.

Jobs that must survive the loss of executors write intermediate tables and checkpoints to the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that setting must point at
shared storage (HDFS, S3, ...). Only a local-mode session without the setting gets a fresh
private folder, so that tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

_LOCK = threading.Lock()


def build_session(master: str | None = None, app_name: str = "tabscore",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs rely on.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run time, and splits
    skewed join partitions. ANSI mode stays on: decoding uses ``try_cast`` throughout. Streams keep
    their state in RocksDB, so that it may outgrow the executors' memory.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, intermediate tables, models and sinks.

    Read from ``spark.checkpoint.dir``. When it is unset and the session runs in local mode, a
    fresh folder is created and recorded in the session; on a cluster an unset value is an error.
    """
    with _LOCK:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            master = spark.sparkContext.master or ""
            if not master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set: point it at a shared folder (HDFS, S3, ...) "
                    "so that checkpoints and intermediate tables survive executor loss")
            root = tempfile.mkdtemp(prefix="tabscore-")
            spark.conf.set("spark.checkpoint.dir", root)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
        return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing path below the work root, unique to this call."""
    root = work_root(spark)
    return os.path.join(root, purpose, uuid.uuid4().hex)


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used before iterative or multi-pass work so that a lost executor re-reads the checkpoint
    instead of recomputing joins. Never a local checkpoint: those die with the executor.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
