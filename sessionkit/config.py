"""Session settings and the shared work folder.

Jobs that store tables (exports, dimensions, incremental targets, stream
checkpoints) write under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``. Only a local-mode session without that setting gets
a fresh temporary folder of its own; on a cluster the setting is required,
because an executor-local temporary folder would not survive a lost executor.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution coalesces small
# shuffle partitions, turns joins against small runtime sides into broadcast
# joins and splits skewed join partitions (one account may hold a large share
# of all sessions).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(app_name: str = "sessionkit", master: str | None = None, **conf: str) -> SparkSession:
    """A SparkSession with :data:`RECOMMENDED_CONF` applied (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="sessionkit-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's stored outputs under :func:`shared_dir`."""
    return "/".join([shared_dir(spark), "sessionkit", *parts])
