"""Session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tidemill", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for, on the environment's master unless one is given.

    AQE re-plans joins and coalesces shuffle partitions from runtime sizes, and its
    skew-join split handles hot keys that survive the explicit salting in the jobs.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    Read from ``spark.checkpoint.dir``. A local-mode session without the setting gets a
    fresh folder of its own under the system temp dir; a cluster session without it is an
    error, since a machine-local folder would not survive the loss of an executor.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs on {master}")
    root = tempfile.mkdtemp(prefix="tidemill-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
