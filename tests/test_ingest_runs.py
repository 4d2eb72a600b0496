"""Scheduled incremental loads across local midnight with an update, a late row and a new column.

The source rows are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

from quayside import schemas
from quayside.plans import ingest
from quayside.session import run_folder
from quayside.sources.store import TableStore

T = datetime
COLS = "id bigint, name string, updated_at timestamp_ntz, partition_value date, etl_inserted timestamp_ntz"


def _write_source(spark, folder, rows, cols=COLS):
    spark.createDataFrame(rows, schemas.schema(cols)).write.mode("overwrite").parquet(f"{folder}/messages.parquet")


def test_runs_across_midnight_with_update_late_row_and_new_column(spark):
    src = run_folder(spark, "source")
    store = TableStore(spark, run_folder(spark, "bronze"))
    runner = ingest.ScheduledIngest(spark, src, store, specs=[ingest.IngestSpec("messages", "incremental", True)])
    d = T(2024, 1, 1).date()
    _write_source(spark, src, [(1, "first", T(2024, 1, 1, 16, 0), d, T(2024, 1, 1, 16, 1)),
                               (2, "second", T(2024, 1, 1, 16, 30), d, T(2024, 1, 1, 16, 31))])
    runner.run([T(2024, 1, 1, 16, 40)])
    runner.run([T(2024, 1, 1, 17, 0)])
    assert runner.marks["messages"] == ingest.Marks(latest=T(2024, 1, 1, 17, 0), prev=T(2024, 1, 1, 16, 40))

    # After midnight: id 1 changes, id 3 arrives late with an earlier updated_at, and a column appears.
    cols = COLS + ", priority int"
    _write_source(spark, src, [(1, "first-renamed", T(2024, 1, 1, 17, 10), d, T(2024, 1, 1, 17, 11), 2),
                               (2, "second", T(2024, 1, 1, 16, 30), d, T(2024, 1, 1, 16, 31), None),
                               (3, "late", T(2024, 1, 1, 16, 50), d, T(2024, 1, 1, 17, 15), 1)], cols)
    runner.run([T(2024, 1, 1, 17, 20)])
    bronze = {r["id"]: r for r in store.read("messages").collect()}
    assert set(bronze) == {1, 2, 3}
    assert bronze[1]["name"] == "first-renamed" and bronze[1]["priority"] == 2
    assert bronze[3]["name"] == "late"                        # re-read from the previous day's last run
    assert bronze[2]["priority"] is None                      # loaded before the column existed
    assert str(bronze[1]["partition_value"]) == "2024-01-02"  # loaded on the new local day
    assert str(bronze[2]["partition_value"]) == "2024-01-01"
    assert runner.marks["messages"] == ingest.Marks(latest=T(2024, 1, 1, 17, 20), prev=T(2024, 1, 1, 16, 40))

    # A rerun of the same run changes nothing.
    before = sorted(map(repr, store.read("messages").collect()))
    runner.run([T(2024, 1, 1, 17, 20)])
    assert sorted(map(repr, store.read("messages").collect())) == before


def test_first_history_load_is_not_sent_to_every_executor(spark):
    day = T(2024, 1, 1).date()
    rows = spark.createDataFrame([(1, "first", T(2024, 1, 1, 16, 0), day, T(2024, 1, 1, 16, 1))], schemas.schema(COLS))
    versions = ingest.with_run(ingest.captured_versions(rows))
    empty = ingest.empty_bronze(spark, rows.drop("partition_value", "etl_inserted").schema)
    loaded = ingest.incremental_history(empty, versions)
    plan = loaded._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "BroadcastExchange" not in plan
    assert [tuple(r) for r in loaded.collect()] == [(1, "first", T(2024, 1, 1, 16, 0), day, T(2024, 1, 1, 23, 0))]


def test_scheduled_history_load_into_a_new_table_merges_by_key(spark, monkeypatch):
    src = run_folder(spark, "source")
    day = T(2024, 1, 1).date()
    _write_source(spark, src, [(1, "first", T(2024, 1, 1, 16, 0), day, T(2024, 1, 1, 16, 1))])
    plans, merge = [], ingest.incremental_history

    def kept(*args):
        merged = merge(*args)
        plans.append(merged._jdf.queryExecution().executedPlan().toString())
        return merged

    monkeypatch.setattr(ingest, "incremental_history", kept)
    store = TableStore(spark, run_folder(spark, "bronze"))
    ingest.ScheduledIngest(spark, src, store, specs=[ingest.IngestSpec("messages", "incremental")]).run([T(2024, 1, 1, 16, 20)])
    assert len(plans) == 1 and "NestedLoop" not in plans[0]
    assert [r["name"] for r in store.read("messages").collect()] == ["first"]


def test_schedule_of_latest_versions_rewrites_a_table_once_and_equals_single_runs(spark, monkeypatch):
    src = run_folder(spark, "source")
    day = T(2024, 1, 1).date()
    times = [(1, T(2024, 1, 1, 15, 0)), (1, T(2024, 1, 1, 16, 50)), (1, T(2024, 1, 1, 17, 30)), (2, T(2024, 1, 1, 16, 10)), (2, T(2024, 1, 1, 18, 30)),
             (3, T(2024, 1, 1, 16, 45)), (4, T(2024, 1, 1, 17, 50))]
    _write_source(spark, src, [(i, f"at {at}", at, day, at) for i, at in times])
    runs = ingest.schedule(T(2024, 1, 1, 16, 20), T(2024, 1, 1, 18, 0))
    specs = [ingest.IngestSpec("messages", "incremental", True)]
    single = ingest.ScheduledIngest(spark, src, TableStore(spark, run_folder(spark, "single")), specs=specs)
    for run in runs:
        single.run([run])
    together = ingest.ScheduledIngest(spark, src, TableStore(spark, run_folder(spark, "together")), specs=specs)
    writes, replace = [], together.store.replace_partitions
    monkeypatch.setattr(together.store, "replace_partitions", lambda *a, **k: writes.append(a[0]) or replace(*a, **k))
    together.run_schedule(runs)
    assert writes == ["messages"]
    assert together.marks == single.marks
    columns = ["id", "name", "updated_at", "partition_value"]
    rows = [sorted(map(tuple, r.store.read("messages").select(columns).collect())) for r in (single, together)]
    assert rows[0] == rows[1] and len(rows[0]) == 4


def test_replay_of_latest_versions_writes_months_once(spark, monkeypatch):
    day = T(2024, 1, 1).date()
    times = [(1, T(2024, 1, 5)), (1, T(2024, 2, 5)), (1, T(2024, 3, 5)), (2, T(2024, 1, 6)), (3, T(2024, 2, 7)), (3, T(2024, 5, 1))]
    source = spark.createDataFrame([(i, f"at {at}", at, day, at) for i, at in times], schemas.schema(COLS))
    store = TableStore(spark, run_folder(spark, "bronze"))
    writes, replace = [], store.replace_partitions
    monkeypatch.setattr(store, "replace_partitions", lambda *a, **k: writes.append(a[0]) or replace(*a, **k))
    rows = ingest.replay_schedule(store, "messages", source, T(2024, 3, 31), False, day).select("id", "updated_at", "partition_value")
    expected = [(1, T(2024, 3, 5)), (2, T(2024, 1, 6)), (3, T(2024, 2, 7))]
    assert sorted(map(tuple, rows.collect())) == [(i, at, at.date()) for i, at in expected]
    assert writes == ["messages"]
