"""The whole refresh: ingest every source to bronze, then the star schema and the marts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans import ingest
from quayside.plans.warehouse import Warehouse
from quayside.session import run_folder
from quayside.sources.store import TableStore
from quayside.sources.tables import CHANGE_EXTRACTS, LOOKUPS, SNAPSHOT_TABLES, read_source


def load_bronze(spark: SparkSession, base: str, store: TableStore, as_of: datetime) -> dict[str, int]:
    """Snapshot tables in full; change extracts through the replayed incremental schedule.

    Bronze tables are written as ``<name>.parquet`` folders so the models read them
    exactly like the source folder.
    """
    counts = {}
    for name in SNAPSHOT_TABLES:
        rows = ingest.snapshot_load(read_source(spark, base, name), as_of)
        counts[name] = store.write(f"{name}.parquet", rows, sort_by=["id"]).count()
    for name in CHANGE_EXTRACTS:
        src = read_source(spark, base, name)
        first = src.agg(F.min(F.to_date("updated_at"))).first()[0]
        counts[name] = ingest.replay_schedule(store, f"{name}.parquet", src, as_of, False, first).count()
    for name in LOOKUPS:
        counts[name] = store.write(f"{name}.parquet", read_source(spark, base, name)).count()
    return counts


def end_to_end_refresh(spark: SparkSession, base: str, as_of: datetime, root: str | None = None) -> DataFrame:
    """Bronze, star schema and marts with one as_of; one row per written table with its row count.

    ``root`` names the folder holding all three layers; a rerun into the same folder with
    the same inputs and as_of leaves every table as it was.
    """
    root = root or run_folder(spark, "refresh")
    bronze = TableStore(spark, f"{root}/bronze")
    counts = [("bronze", t, n) for t, n in load_bronze(spark, base, bronze, as_of).items()]
    wh = Warehouse(spark, bronze.root, root=f"{root}/warehouse", as_of=as_of, message_lookback=None)
    counts += [("star_schema", r["table_name"], r["row_count"]) for r in wh.star_schema_refresh().collect()]
    counts += [("mart", r["table_name"], r["row_count"]) for r in wh.mart_refresh().collect()]
    return spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")
