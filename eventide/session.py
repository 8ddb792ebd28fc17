"""Session factory and shared scratch locations.

Jobs that write intermediate tables or streaming checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``. Only when that setting is missing (a laptop or a
test) does :func:`scratch_root` pick a local folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "eventide", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the operators rely on.

    Times are handled as UTC instants; AQE coalesces small shuffles and splits skewed join
    partitions; streaming state lives in RocksDB so it can exceed executor heap.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint dir) when the cluster sets one;
    otherwise creates a private local folder and registers it as the checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="eventide-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job under the scratch root."""
    path = f"{scratch_root(spark)}/eventide/{job}/{uuid.uuid4().hex}"
    if path.startswith("file:") or "://" not in path and spark.sparkContext.master.startswith("local"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
