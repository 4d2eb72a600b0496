"""Jobs that continue from stored tables: daily runs, history loads and deletions. Rows made here are made up."""

import collections
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from quayside import jobs
from quayside.plans import deletes, identities, warehouse
from quayside.session import run_folder
from quayside.sources.store import TableStore
from quayside.sources.tables import CHANGE_EXTRACTS, read_source


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_daily_runs_merge_into_what_earlier_runs_left(spark, base):
    root = run_folder(spark, "daily")
    wh = warehouse.daily_runs(spark, base, root, jobs.DAILY_RUNS)
    assert_same(warehouse.stored_changes(wh), base, warehouse.DAILY_RUNS_SQL)
    tables = [t for t in warehouse.STAR_TABLES if t != "dim_date"]
    before = {t: rows_of(wh.store.read(t)) for t in tables}
    assert wh.store.read("fct_account_agg").select("partition_date").distinct().count() == 3
    assert wh.store.read("fct_active_users_cumulated").select("etl_inserted").distinct().count() == 3
    assert wh.store.read("fct_active_users_daily").select("etl_inserted").distinct().count() == 1
    again = warehouse.daily_runs(spark, base, root, jobs.DAILY_RUNS[-1:])
    assert {t: rows_of(again.store.read(t)) for t in tables} == before


def test_stored_current_messages_leave_out_texts_and_give_the_same_facts(spark, base):
    stored, plain = (warehouse.Warehouse(spark, base, materialize_current=kept) for kept in (True, False))
    assert "content" not in stored.current("messages").columns
    assert rows_of(stored.message_rows(30).drop("partition_value")) == rows_of(plain.message_rows(30).drop("partition_value"))


def history_run_by_run(rows, runs):
    """The stored (id, load day) -> updated_at after loading run by run, with marks kept as plainly as possible."""
    by_id = collections.defaultdict(list)
    for i, at in rows:
        by_id[i].append(at)
    stored, latest, prev = {}, None, None
    for run in runs:
        day, low = (run + timedelta(hours=7)).date(), prev or latest
        for i, times in by_id.items():
            seen = [t for t in times if t <= run]
            if seen and (low is None or max(seen) > low):
                stored[i, day] = max(seen)
        if latest is not None and (latest + timedelta(hours=7)).date() != day:
            prev = latest
        latest = run
    return stored


def test_history_loads_equal_single_runs(spark, base):
    runs, at = [], jobs.RESUME_START
    while at <= jobs.REPORT_AS_OF:
        if not jobs.RESUME_STOP[0] < at < jobs.RESUME_STOP[1]:
            runs.append(at)
        at += timedelta(minutes=20)
    found = collections.defaultdict(dict)
    for r in jobs.ingest_history_from_marks(spark, base).collect():
        assert (r.id, r.partition_value) not in found[r.table_name]
        found[r.table_name][r.id, r.partition_value] = r.updated_at
    for name in CHANGE_EXTRACTS:
        rows = {(r.id, r.updated_at) for r in read_source(spark, base, name).select("id", "updated_at").collect()}
        assert found[name] == history_run_by_run(rows, runs)


def test_deleted_rows_leave_all_stored_tables(spark):
    store = TableStore(spark, run_folder(spark, "deletes"))
    messages = spark.range(40).select("id", (F.col("id") % 4 + 202401).alias("load_month"), F.lit("x").alias("content"))
    store.write("messages", messages, partition_by=["load_month"])
    store.write("fct_message", messages.select("id", (F.col("id") % 2 + 202401).alias("created_month")), partition_by=["created_month"])
    store.write("attachments", spark.range(5).union(spark.range(5)))  # repeated rows
    # The source lost a whole month of messages and two rows of another.
    left = messages.filter("load_month != 202403 AND id NOT IN (4, 8)").drop("load_month")
    files = [f.removeprefix("file:").replace("///", "/") for f in store.read("messages").inputFiles()]
    untouched = {f: os.path.getmtime(f) for f in files if "=202402/" in f or "=202404/" in f}
    gone = [*range(2, 40, 4), 4, 8]
    sources = {"messages": left, "attachments": spark.range(1, 9)}
    found = deletes.apply_source_deletes(store, sources)
    assert sorted(map(tuple, found.collect())) == sorted([("attachments", 0)] * 2 + [(t, i) for t in ("messages", "fct_message") for i in gone])
    for name in ("messages", "fct_message"):
        assert sorted(r.id for r in store.read(name).collect()) == sorted(set(range(40)) - set(gone))
    assert sorted(r.id for r in store.read("attachments").collect()) == [1, 1, 2, 2, 3, 3, 4, 4]
    assert untouched and untouched == {f: os.path.getmtime(f) for f in untouched}
    assert deletes.apply_source_deletes(store, sources).count() == 0
    with pytest.raises(ValueError, match="no rows"):
        deletes.apply_source_deletes(store, {"messages": left.limit(0)})
    assert store.read("messages").count() == 28


def test_people_are_found_through_chains_of_matches(spark):
    rows = [(i, 1, f"+{i // 2}0{i // 2}", f" P{(i + 1) // 2}@x.org ") for i in range(2, 60)]  # each entry matches the next
    rows += [(100, 1, "+10 1", None), (101, 2, "+101", "P1@X.ORG"), (102, 1, None, " "), (103, 1, "none", ""), (104, 1, "( )", "  ")]
    rows += [(200 + i, 3, "0 0-0", None) for i in range(30)]  # one number that many share
    entries = spark.createDataFrame(rows, "id long, account_id long, phone_number string, email string").repartition(4)
    found = {r.id: (r.person_id, r.num_entries) for r in identities.merge_duplicate_contacts(entries).collect()}
    alone = {i: (i, 1) for i in (101, 102, 103, 104)}
    assert found == {i: (2, 59) for i in [*range(2, 60), 100]} | alone | {200 + i: (200, 30) for i in range(30)}
