"""Removing stored rows that the source has deleted.

Loads by change time never see a deletion. This job compares the stored ids with those
that the source still has, and takes the rest out of the bronze tables and of the facts
built from them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.sources.store import TableStore

# Facts that hold a row for each row of a bronze table, under the same id.
FACTS_OF = {"fct_conversation": "support_conversations", "fct_message": "messages"}
MONTH_COLUMNS = ("load_month", "created_month")


def remove_missing(store: TableStore, name: str, present: DataFrame, log: str) -> DataFrame:
    """Remove the rows of table ``name`` whose id is not in ``present``; returns the removed ids.

    The ids are written under the name ``log`` first, so a stop during the removal leaves a
    list of what was due, and the next run finishes it. Of a table stored by month, only the
    months that lose rows are read in full and rewritten. Rows without an id stay.
    """
    stored = store.read(name)
    month = next((c for c in MONTH_COLUMNS if c in stored.columns), None)
    ids = stored.filter("id IS NOT NULL").select("id", *[month] * bool(month))
    gone = store.write(log, ids.join(present.select("id").distinct(), "id", "left_anti"))
    if gone.isEmpty():
        return gone.select("id")
    kept = stored.join(gone.select("id").distinct(), "id", "left_anti").select(stored.columns)
    if month is None:
        store.write(name, kept, sort_by=["id"], reads_itself=True)
        return gone.select("id")
    months = {r[0] for r in gone.select(month).distinct().collect()}
    kept = kept.filter(F.col(month).isin(*months))
    emptied = months - {r[0] for r in kept.select(month).distinct().collect()}
    if emptied != months:
        store.replace_partitions(name, kept, [month], sort_by=["id"])
    for value in sorted(emptied):
        store.replace_partition_value(name, store.spark.createDataFrame([], stored.schema), month, str(value))
    return gone.select("id")


def apply_source_deletes(store: TableStore, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Bring the stored tables named in ``sources``, and their facts, in line with what each source still has.

    Returns ``table_name`` and ``id`` of every removed row. A source without any row is taken
    for a failed read: the job stops before it changes anything.
    """
    for name, source in sources.items():
        if source.isEmpty():
            raise ValueError(f"source table {name} has no rows; nothing was removed")
    run = uuid.uuid4().hex[:8]
    tables = {name: name for name in sources} | {fact: name for fact, name in FACTS_OF.items() if name in sources and store.exists(fact)}
    removed = [
        remove_missing(store, table, sources[name], f"_deletes/{run}/{table}").select(F.lit(table).alias("table_name"), "id")
        for table, name in tables.items()
    ]
    result = removed[0]
    for rows in removed[1:]:
        result = result.unionByName(rows)
    return result
