"""Spark session settings and the shared folder that jobs write into.

Every job in this package is a lazy DataFrame plan; the settings below are the
ones the plans are written against: UTC session time, ANSI SQL, adaptive query
execution (runtime broadcast of genuinely small sides, partition coalescing and
skew-join splitting) and no web UI.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def local_session(
    storage: str | None = None, cores: int | str = "*", shuffle_partitions: int = 8, app: str = "quayside"
) -> SparkSession:
    """A local session with the package's settings, for tests and single-machine runs.

    ``storage`` is the folder that jobs write tables and checkpoints to; without it
    the session keeps what the Spark defaults say.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    if storage:
        builder = builder.config("spark.checkpoint.dir", storage)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder for checkpoints and written tables, which all executors share.

    It is the session's ``spark.checkpoint.dir``, set when the session starts.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("start the session with spark.checkpoint.dir set to a folder that all executors share")
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder for one job run under the shared root; runs never share state by accident."""
    return f"{shared_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"
