"""Merges without a table format: each returns the next state of the target table.

A merge is a full outer join of the stored state with the incoming rows on the
key, shuffled once on that key. Presence markers, not ``coalesce``, decide which
side a value comes from, so an update to NULL is kept. Nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Side = Callable[[str], Column]
Guard = Callable[[Side, Side], Column]

_T = "_tgt_"
_S = "_src_"


def changed(*cols: str) -> Guard:
    """Guard that fires when any of ``cols`` differs, NULL counting as different from a value."""

    def guard(t: Side, s: Side) -> Column:
        out = F.lit(False)
        for c in cols:
            out = out | ~t(c).eqNullSafe(s(c))
        return out

    return guard


def always(t: Side, s: Side) -> Column:
    return F.lit(True)


def _check_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    # Duplicate source keys would make a merge ambiguous; callers reduce the source
    # to one row per key first (see operators.versions). This is a plan-time check of
    # the declared columns only, never a data scan.
    missing = [k for k in keys if k not in source.columns]
    if missing:
        raise ValueError(f"merge keys {missing} are not source columns")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str] | None = None,
    when: Guard = always,
) -> DataFrame:
    """Matched rows passing ``when`` take ``update_cols`` from the source; new keys are inserted.

    The result has the target's columns and types. Source columns the target lacks are
    ignored; target columns the source lacks are NULL on insert.
    """
    _check_unique_keys(source, keys)
    cols = target.columns
    types = {f.name: f.dataType for f in target.schema.fields}
    update = list(cols if update_cols is None else update_cols)
    t = target.select(*[F.col(c).alias(_T + c) for c in cols], F.lit(True).alias(_T + "present"))
    s = source.select(
        *[(F.col(c) if c in source.columns else F.lit(None)).cast(types[c]).alias(_S + c) for c in cols],
        F.lit(True).alias(_S + "present"),
    )
    joined = t.join(s, on=[t[_T + k] == s[_S + k] for k in keys], how="full_outer")

    def tcol(c: str) -> Column:
        return F.col(_T + c)

    def scol(c: str) -> Column:
        return F.col(_S + c)

    in_t = tcol("present").isNotNull()
    in_s = scol("present").isNotNull()
    take_source = in_t & in_s & when(tcol, scol)
    out = []
    for c in cols:
        if c in keys:
            out.append(F.when(in_t, tcol(c)).otherwise(scol(c)).alias(c))
        elif c in update:
            out.append(F.when(take_source, scol(c)).when(in_t, tcol(c)).otherwise(scol(c)).alias(c))
        else:
            out.append(F.when(in_t, tcol(c)).otherwise(scol(c)).alias(c))
    return joined.select(*out)


def upsert_if_changed(
    target: DataFrame, source: DataFrame, keys: Sequence[str], changed_cols: Sequence[str], update_cols: Sequence[str]
) -> DataFrame:
    """Update ``update_cols`` only when a version or status column differs (NULL-safe)."""
    return upsert(target, source, keys, update_cols, changed(*changed_cols))


def upsert_columns(target: DataFrame, source: DataFrame, keys: Sequence[str], update_cols: Sequence[str]) -> DataFrame:
    """Always update ``update_cols``; every other column keeps its first stored value."""
    return upsert(target, source, keys, update_cols, always)


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert rows whose key is new; never update."""
    types = {f.name: f.dataType for f in target.schema.fields}
    fresh = source.join(target.select(*keys), on=list(keys), how="left_anti")
    aligned = fresh.select(
        *[(F.col(c) if c in fresh.columns else F.lit(None)).cast(types[c]).alias(c) for c in target.columns]
    )
    return target.unionByName(aligned)


def upsert_mapped(
    target: DataFrame,
    source: DataFrame,
    conflict_columns: Sequence[str],
    select_columns: Sequence[str],
    insert_columns: Sequence[str],
    conflict_action: str = "update",
) -> DataFrame:
    """Insert source rows through a column mapping; on key conflict update mapped columns or ignore.

    ``select_columns[i]`` of the source feeds ``insert_columns[i]`` of the target.
    Inconsistent arguments raise ``ValueError`` before any plan is built.
    """
    if len(select_columns) != len(insert_columns):
        raise ValueError("select_columns and insert_columns must have the same length")
    if not conflict_columns or any(c not in insert_columns for c in conflict_columns):
        raise ValueError("every conflict column must be one of the insert columns")
    action = conflict_action.lower()
    if action not in ("update", "ignore"):
        raise ValueError("conflict_action must be 'update' or 'ignore'")
    missing = [c for c in select_columns if c not in source.columns]
    if missing:
        raise ValueError(f"select columns {missing} are not source columns")
    mapped = source.select(*[F.col(s).alias(i) for s, i in zip(select_columns, insert_columns)])
    if action == "ignore":
        return insert_if_absent(target, mapped, conflict_columns)
    update = [c for c in insert_columns if c not in conflict_columns]
    return upsert_columns(target, mapped, conflict_columns, update)
