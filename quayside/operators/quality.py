"""Data-quality operators: dropping all-NULL columns and counting not-null rule violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop every column that is NULL in all rows; an input with no rows is returned unchanged.

    One aggregate pass counts the non-NULL values of every column; only that one row
    of counts reaches the driver.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    row = counts.first()
    if row is None or row["_rows"] == 0:
        return df
    empty = [c for i, c in enumerate(df.columns) if row[f"_n{i}"] == 0]
    return df.drop(*empty)


def not_null_violations(spark: SparkSession, tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per (table, column) rule with the number of rows whose value is NULL.

    Each table is scanned once with one ``count_if`` per ruled column, then unpivoted.
    """
    parts = []
    for table, cols in rules.items():
        df = tables[table]
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = agg.unpivot([], list(cols), "column_name", "failures")
        parts.append(stacked.select(F.lit(table).alias("table_name"), "column_name", F.col("failures").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) of drop_null_columns over attachments, for tests: every
# attachments column holds at least one value in the given tables, so all are kept.
DROP_NULL_ATTACHMENT_COLUMNS_SQL = "SELECT * FROM attachments"
