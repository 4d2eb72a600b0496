"""Choosing rows by version: current version per key, latest rows per key, latest batch.

These are window or semi-join plans. Windows are partitioned by the entity key
(message id, contact id, ...), never by a coarse key such as the account, so a
hot account cannot pile its rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VERSION_ORDER = ("updated_at", "etl_inserted")


def latest_versions(df: DataFrame, keys: Sequence[str] = ("id",), order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` values (NULL ranks lowest).

    Whole-row copies collapse to one row. Spark plans ``row_number() == 1`` with a
    partial group limit before the shuffle, so each task ships at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop("_version_rank")


def top1_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under an explicit ordering."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def rows_at_key_max(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Rows whose ``ts`` equals the greatest ``ts`` of their key; ties are all kept."""
    w = Window.partitionBy(*keys)
    return df.withColumn("_key_max", F.max(ts).over(w)).filter(F.col(ts) == F.col("_key_max")).drop("_key_max")


def rows_at_global_max(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows equal to the table-wide maximum of each column, each maximum taken separately.

    The maxima form a one-row frame, so broadcasting it is always safe.
    """
    maxima = df.agg(*[F.max(c).alias(f"_max_{c}") for c in cols])
    cond = [df[c] == maxima[f"_max_{c}"] for c in cols]
    return df.join(F.broadcast(maxima), on=cond, how="left_semi")


# Reference SQL (DuckDB dialect) of latest_versions for the three change extracts,
# used by tests to state report results independently of the DataFrame code.
_LATEST = (
    "SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY id "
    "ORDER BY updated_at DESC NULLS LAST, etl_inserted DESC) AS _rn FROM {table}) WHERE _rn = 1"
)
CURRENT_MESSAGES_SQL = _LATEST.format(table="messages")
CURRENT_CONTACTS_SQL = _LATEST.format(table="contacts")
CURRENT_CONVERSATIONS_SQL = _LATEST.format(table="support_conversations")
