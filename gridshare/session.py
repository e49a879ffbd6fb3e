"""Spark session helpers and the shared working folder for stored tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (coalescing small shuffle
# partitions, splitting skewed join partitions) and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "gridshare", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return the session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job-owned tables.

    It is the folder the session names in ``spark.checkpoint.dir``.  Only a
    local session without one gets a fresh private folder; a cluster session
    without one is refused, because a machine-local folder is not visible to
    every executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="gridshare-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one job run."""
    return f"{shared_folder(spark)}/gridshare/{name}-{uuid.uuid4().hex[:12]}"
