"""Spark session settings and the shared working folder.

Every job that writes a table, a quarantine or a streaming checkpoint puts it
under the session's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster names shared storage that all executors and the driver can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs need in any session: JSON objects with a repeated key keep
# the last value instead of being rejected.
REQUIRED_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Defaults for sessions built here: times shown in UTC, and adaptive execution
# (which re-plans each shuffle from its real size: partitions are
# coalesced towards the advisory size and skewed join partitions are split,
# so ``spark.sql.shuffle.partitions`` can be set high for large inputs).
JOB_CONF = {
    **REQUIRED_CONF,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}


def build_session(master: str | None = None, app_name: str = "cinecrate",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the settings the jobs need to an existing session (other settings are left alone)."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables, quarantines and checkpoints.

    Read from the session. Only when nothing is set and the session runs in
    local mode (local runs and tests) is a fresh local folder created and
    registered; on a cluster an unset folder is an error, since a local one
    would not be visible to the executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            spark.sparkContext.setCheckpointDir(current)
            current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cinecrate-"))
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path under the working folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
