"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LOCAL_ROOT_CONF = "farelens.local.root"


def local_session(app: str = "farelens", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for tests and benchmarks on one machine."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.ansi.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stores and streaming progress.

    It is read from ``spark.checkpoint.dir``. On a local master with no
    setting, a fresh temporary folder is chosen once per session; on a
    cluster the setting is required, because a machine-local folder would not
    be visible to every executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(LOCAL_ROOT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="farelens-")
        spark.conf.set(LOCAL_ROOT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the working root for one run of a job."""
    return os.path.join(work_root(spark), name, uuid.uuid4().hex[:12])
