"""Row numbers over a whole table without gathering it in one task.

Rows are dealt into buckets by a hash, buckets are counted, and a running sum over the
counts gives every bucket its first number. Only the table of counts, which has one row
per bucket, is summed in order; rows are numbered inside their own bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000


def numbered(
    rows: DataFrame,
    identity: Sequence[str],
    name: str,
    within: Sequence[str] = (),
    by: Sequence[str] = (),
    total: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """``rows`` with a column ``name``: 0, 1, 2 ... in each group of ``within``, in the order of ``by``.

    Among equal values of ``by`` the order is that of a hash of ``identity``, so the
    numbers depend on the rows alone, not on how files or partitions divide them. Rows
    that agree in all ``identity`` columns are interchangeable. ``rows`` is evaluated
    twice and must give the same rows both times. Columns of ``within`` and ``by`` must
    not be NULL.
    """
    total = rows.count() if total is None else total
    buckets = max(1, -(-total // rows_per_bucket))
    keys = [*within, *by, "_bucket"]
    rows = rows.withColumn("_order", F.xxhash64(*identity)).withColumn("_bucket", F.pmod(F.col("_order"), F.lit(buckets)))
    in_order = Window.partitionBy(*within).orderBy(*by, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy(*keys).agg(F.count("*").alias("_n"))
    first = first.select(*keys, F.coalesce(F.sum("_n").over(in_order), F.lit(0)).alias("_first"))
    inside = Window.partitionBy(*keys).orderBy("_order", *identity)
    placed = rows.join(first, keys).withColumn(name, F.col("_first") + F.row_number().over(inside) - 1)
    return placed.drop("_order", "_bucket", "_first")


def map_exactly(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``rows.mapInPandas``, with ``doc_id`` passed as text.

    pandas holds whole numbers as floating point once a NULL is among them, and large ids
    would come back changed.
    """

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in function(batches):
            yield found.assign(doc_id=found["doc_id"].astype(object))

    found = rows.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(apply, schema.replace("doc_id long", "doc_id string"))
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def lowest(rows: DataFrame, order: Column, count: int) -> DataFrame:
    """The ``count`` rows of ``rows`` that are lowest by ``order``, a 64-bit hash.

    A bound on the hash leaves hardly more than these before they are sorted. Without it,
    every partition would send as many rows as are wanted in all.
    """
    share = (1.2 * count + 100) / max(rows.count(), 1)
    if share < 0.5:
        rows = rows.where(order <= int(2**64 * share) - 2**63)
    return rows.orderBy(order).limit(count)


def words_in(text: Column) -> Column:
    """Number of runs of characters other than space and tab to carriage return; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
