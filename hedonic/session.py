"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job here is written for: adaptive execution re-plans joins
# and partition counts from measured sizes, and skewed shuffle partitions are
# split at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "hedonic", extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, saved stages and models.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    set on the SparkContext). Jobs never fall back to a machine-local folder:
    without a shared folder they raise.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
        if path:
            # getCheckpointDir returns a per-application sub folder; its parent
            # is the folder that was configured.
            path = os.path.dirname(path.rstrip("/"))
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only when none is set."""
    try:
        return shared_dir(spark)
    except RuntimeError:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        return fallback


# Optional override of the library's work folder (it must itself be shared).
WORK_DIR_CONF = "spark.hedonic.workDir"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for this library's saved tables and models."""
    root = spark.conf.get(WORK_DIR_CONF, None) or os.path.join(shared_dir(spark), "hedonic")
    return os.path.join(root, *parts)


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the shared folder (for one run's scratch output)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def shared_checkpoints(spark: SparkSession) -> None:
    """Have checkpoints go to the shared folder, unless a folder is set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the shared checkpoint folder (cuts lineage; survives executor loss)."""
    shared_checkpoints(df.sparkSession)
    return df.checkpoint(eager=True)


# Default row bound for shipping a side table whole to every task.
BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(df, max_rows: int = BROADCAST_MAX_ROWS):
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count is taken on the (small, reference-sized) side itself; a side
    beyond the bound is left to the planner, which then shuffles both sides of
    the join on its keys instead of copying the side to every task.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
