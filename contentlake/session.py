"""Spark session settings shared by the jobs.

On a cluster the session comes from the platform and the shared checkpoint
folder is named by ``spark.checkpoint.dir``; the jobs only read that setting.
``build_session`` is the convenience used for local runs and tests: it picks a
checkpoint folder only when none is configured.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    app_name: str = "contentlake",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for the jobs.

    AQE re-plans joins and coalesces shuffle partitions at run time, skewed
    join partitions are split, the session zone is UTC (all stored epochs and
    event times are UTC) and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions or 8),
        # Iterative jobs run many short stages; keep the driver's status store small
        # and let the cleaner remove checkpoint files of unreferenced lineage cuts.
        "spark.ui.retainedJobs": "100",
        "spark.ui.retainedStages": "100",
        "spark.ui.retainedTasks": "10000",
        "spark.sql.ui.retainedExecutions": "50",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    conf.update(extra or {})
    local = (master or "").startswith("local")
    if local and CHECKPOINT_CONF not in conf:
        conf[CHECKPOINT_CONF] = tempfile.mkdtemp(prefix="contentlake-ckpt-")
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster an unset setting is an error: a machine-local folder would
    not survive the loss of an executor, so the jobs never invent one. Only a
    local-mode session without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="contentlake-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def materialize(df):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared checkpoint folder.

    Later reads see exactly the checkpointed partitions, so results that
    depend on partition contents (such as per-partition offsets) stay
    consistent even when tasks are retried.
    """
    checkpoint_root(df.sparkSession)
    # Cached first, so the eager checkpoint writes what its count computed
    # instead of computing the plan a second time.
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path below the shared checkpoint folder for one run's tables."""
    base = checkpoint_root(spark).rstrip("/")
    return f"{base}/{name}-{os.urandom(6).hex()}"
