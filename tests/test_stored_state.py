"""Replacing partitions must neither lose nor repeat stored rows. All source rows are made up for the tests."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from quayside import schemas
from quayside.plans import ingest, reports
from quayside.plans.warehouse import Warehouse
from quayside.session import run_folder
from quayside.sources.store import TableStore
from tests.test_cases import CONV_COLS, MESSAGE_COLS, conversation, frame, message

T = datetime
COLS = "id bigint, name string, updated_at timestamp_ntz, partition_value date, etl_inserted timestamp_ntz"


def version(id, name, at):
    return (id, name, at, at.date(), at)


def scheduled(spark, only_latest):
    folder = run_folder(spark, "source")
    store = TableStore(spark, run_folder(spark, "bronze"))
    runner = ingest.ScheduledIngest(spark, folder, store, specs=[ingest.IngestSpec("messages", "incremental", only_latest)])

    def load(rows, at):
        spark.createDataFrame(rows, schemas.schema(COLS)).write.mode("overwrite").parquet(f"{folder}/messages.parquet")
        runner.run([at])
        return sorted((r["id"], r["name"], str(r["partition_value"])) for r in store.read("messages").collect())

    return load


def test_a_row_that_leaves_its_month_empty_is_stored_once(spark):
    load = scheduled(spark, only_latest=True)
    load([version(1, "old", T(2024, 1, 20, 1))], T(2024, 1, 20, 2))
    assert load([version(1, "new", T(2024, 2, 3, 1))], T(2024, 2, 3, 2)) == [(1, "new", "2024-02-03")]


def test_history_mode_keeps_a_row_per_load_day(spark):
    load = scheduled(spark, only_latest=False)
    load([version(1, "old", T(2024, 1, 20, 1))], T(2024, 1, 20, 2))
    assert load([version(1, "new", T(2024, 1, 21, 1))], T(2024, 1, 21, 2)) == [(1, "new", "2024-01-21"), (1, "old", "2024-01-20")]


def test_history_resumed_inside_a_month_keeps_its_earlier_days(spark):
    store = TableStore(spark, run_folder(spark, "bronze"))
    rows = [version(i, "v", T(2024, 1, day, 1)) for i, day in enumerate((5, 12, 25))]
    source = spark.createDataFrame(rows, schemas.schema(COLS))
    ingest.replay_schedule(store, "messages", source, T(2024, 1, 20, 12), True, date(2024, 1, 1))
    out = ingest.replay_schedule(store, "messages", source, T(2024, 1, 31, 12), True, date(2024, 1, 21))
    assert sorted(r["id"] for r in out.collect()) == [0, 1, 2]


def test_two_loads_of_one_day_both_stay(spark):
    base, root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), run_folder(spark, "warehouse")
    for minute in (0, 20, 20):
        out = Warehouse(spark, base, root, as_of=T(2024, 3, 31, 10, minute)).build_fct_active_users_cumulated()
    counts = [r["count"] for r in out.groupBy("etl_inserted").count().collect()]
    assert len(counts) == 2 and counts[0] == counts[1]


def test_a_reply_without_a_sender_id_answers_the_contact(spark):
    rows = [message(1, T(2024, 1, 5, 1), mtype=0, sender_type="Contact", sender=100), message(2, T(2024, 1, 5, 1, 1), sender=None)]
    out = reports.first_response_time(frame(spark, rows, MESSAGE_COLS), frame(spark, [conversation(1)], CONV_COLS)).first()
    assert (out["num_answered"], out["max_wait_seconds"]) == (1, pytest.approx(60.0))
