"""Session construction and shared-folder helpers.

Jobs never invent machine-local scratch space: folders for checkpoints,
stream state and job outputs are taken under the cluster's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "screenwright",
                  shuffle_partitions: int | None = None, state_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    ``state_dir`` becomes ``spark.checkpoint.dir``, which Spark takes only when
    a session starts; on a cluster it must be a folder that all hosts share.

    AQE stays on so that joins against small dimension tables become
    broadcasts only after Spark has measured them, and skewed shuffle
    partitions (one file or one request holding a large share of all rows)
    are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if state_dir:
        builder = builder.config(CHECKPOINT_CONF, state_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir``, else one under the warehouse.

    The warehouse is where the session keeps its tables, so every executor can
    reach it; a machine-local temporary folder would not survive the loss of a host.
    """
    root = (spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
            or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_job_state")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/screenwright/{purpose}-{uuid.uuid4().hex}"


def job_output(spark: SparkSession, out: str | None, purpose: str) -> str:
    """``out`` when the caller names an output folder, else a fresh job folder."""
    return out.rstrip("/") if out else job_folder(spark, purpose)
