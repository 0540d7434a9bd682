"""Spark session defaults and the shared working folder.

Every job that writes tables, checkpoints or staging files puts them under the
folder the cluster names in ``spark.checkpoint.dir``: that folder is shared by
all executors, so writes survive the loss of any one of them. The session sets
it; this module only reads it and hands out fresh sub-folders per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "paystrata", **conf: str) -> SparkSession:
    """Create (or reuse) a session tuned for the HR pipeline.

    Adaptive execution stays on so joins switch to broadcast only after the
    runtime size of a side is known, skewed partitions are split, and shuffle
    partitions are coalesced. Timestamps are read and written in UTC.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must never fall back to a
    folder that only one machine can see.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; configure a shared folder for tables and checkpoints"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` when none is named."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.conf.set(CHECKPOINT_CONF, fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        return fallback.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, never used folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
