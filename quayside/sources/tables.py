"""Reading the bronze source tables.

Each source is one Parquet dataset named after the table inside a folder. The
readers stay lazy so that Catalyst prunes columns and pushes filters into the
scan; nothing here triggers a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.versions import latest_versions

SNAPSHOT_TABLES = ("accounts", "users", "account_users", "inboxes", "channel_whatsapp", "campaigns", "attachments")
CHANGE_EXTRACTS = ("contacts", "support_conversations", "messages")
LOOKUPS = ("template_prices", "error_codes")
LOAD_COLUMNS = ("partition_value", "etl_inserted")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One source table as stored."""
    return spark.read.parquet(table_path(base, name))


def read_current(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A change extract reduced to its current version per id."""
    return latest_versions(read_source(spark, base, name))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as one file rather than as a folder of files."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(jvm_path).isFile())


def source_exists(spark: SparkSession, base: str, name: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(base, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))
