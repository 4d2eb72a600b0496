"""Comparing two snapshots of a table: which keys were inserted, updated, deleted or unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERTED, UPDATED, DELETED, UNCHANGED = "inserted", "updated", "deleted", "unchanged"


def classify_changes(
    previous: DataFrame, current: DataFrame, key: str = "id", compare: Sequence[str] | None = None,
    show: Sequence[str] = (),
) -> DataFrame:
    """One row per key in either snapshot with its change class.

    ``compare`` columns (default: every common non-key column) are compared with NULL
    equal to NULL. For each ``show`` column the result has ``<col>_before`` and
    ``<col>_after``, NULL where the key is absent. One full outer join on the key.
    """
    cols = list(compare) if compare is not None else [c for c in current.columns if c != key and c in previous.columns]
    p = previous.select(F.col(key).alias("_k"), F.lit(True).alias("_in_prev"), *[F.col(c).alias(f"_p_{c}") for c in set(cols) | set(show)])
    c = current.select(F.col(key).alias("_k"), F.lit(True).alias("_in_cur"), *[F.col(x).alias(f"_c_{x}") for x in set(cols) | set(show)])
    j = p.join(c, "_k", "full_outer")
    same = F.lit(True)
    for col in cols:
        same = same & F.col(f"_p_{col}").eqNullSafe(F.col(f"_c_{col}"))
    change = (
        F.when(F.col("_in_prev").isNull(), F.lit(INSERTED))
        .when(F.col("_in_cur").isNull(), F.lit(DELETED))
        .when(same, F.lit(UNCHANGED))
        .otherwise(F.lit(UPDATED))
    )
    out = [F.col("_k").alias(key), change.alias("change")]
    for s in show:
        out += [F.col(f"_p_{s}").alias(f"{s}_before"), F.col(f"_c_{s}").alias(f"{s}_after")]
    return j.select(*out)
