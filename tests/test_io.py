"""Streaming restarts, compaction, type normalisation, JDBC publishing and approximate reports."""

from __future__ import annotations

import json
import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.functions.dates import month_key

from quayside.operators.schema import normalize_types
from quayside.plans import approx
from quayside.session import run_folder
from quayside.functions import cleanse
from quayside.sources.maintenance import compact_files, merged_files
from quayside.sources.store import TableStore
from quayside.sources.tables import read_current, read_source
from quayside.streaming import messages as streaming

T = datetime


def _write_change_files(spark, folder, base, parts):
    """Split the messages table into change files by load day, written in load order."""
    msgs = read_source(spark, base, "messages")
    days = sorted(r[0] for r in msgs.select("partition_value").distinct().collect())
    chunks = [days[i::parts] for i in range(parts)]
    for i, chunk in enumerate(chunks):
        msgs.filter(F.col("partition_value").isin(chunk)).coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return msgs.schema


def test_stream_restart_gives_the_same_table(spark, base):
    folder = run_folder(spark, "changes")
    schema = _write_change_files(spark, f"{folder}/all", base, 4)
    root = run_folder(spark, "stream-a")
    full = streaming.upsert_messages_to_bronze(spark, streaming.message_stream(spark, f"{folder}/all", schema, 1), root)
    expected = sorted(map(repr, read_current(spark, base, "messages").collect()))
    assert sorted(map(repr, full.select(*schema.fieldNames()).collect())) == expected

    # First half of the files, stop, then the rest appears and the stream resumes from its checkpoint.
    partial = f"{folder}/partial"
    msgs = read_source(spark, base, "messages")
    days = sorted(r[0] for r in msgs.select("partition_value").distinct().collect())
    half = len(days) // 2
    msgs.filter(F.col("partition_value").isin(days[:half])).write.parquet(f"{partial}/part=000")
    root_b = run_folder(spark, "stream-b")
    streaming.upsert_messages_to_bronze(spark, streaming.message_stream(spark, partial, schema, 1), root_b)
    msgs.filter(F.col("partition_value").isin(days[half:])).write.parquet(f"{partial}/part=001")
    resumed = streaming.upsert_messages_to_bronze(spark, streaming.message_stream(spark, partial, schema, 1), root_b)
    assert sorted(map(repr, resumed.select(*schema.fieldNames()).collect())) == expected


def test_stream_counts_equal_batch_counts(spark, base):
    folder = run_folder(spark, "changes")
    schema = _write_change_files(spark, folder, base, 3)
    counts = streaming.account_daily_counts(spark, streaming.message_stream(spark, folder, schema, 1), run_folder(spark, "s"))
    want = streaming.account_daily_counts_of(read_current(spark, base, "messages")).drop("_rows")
    assert sorted(map(repr, counts.collect())) == sorted(map(repr, want.select(*counts.columns).collect()))


@pytest.mark.parametrize("committed", [True, False])
def test_stream_survives_a_stop_at_every_write(spark, base, monkeypatch, committed):
    folder = run_folder(spark, "changes")
    schema = _write_change_files(spark, folder, base, 2)
    write, writes = TableStore.write_version, []

    def stopping(store, *args):
        path = write(store, *args)
        writes.append(path)
        if writes.count(path) == 1:  # the first attempt at each write ends the stream
            if not committed:
                fs, marker = store._fs_path(f"{path}/_SUCCESS")
                fs.delete(marker, False)
            raise RuntimeError("stopped")
        return path

    monkeypatch.setattr(TableStore, "write_version", stopping)
    root, counts = run_folder(spark, "s"), None
    for _ in range(6):
        try:
            counts = streaming.account_daily_counts(spark, streaming.message_stream(spark, folder, schema, 1), root)
            break
        except Exception as error:
            assert "stopped" in str(error)
    want = streaming.account_daily_counts_of(read_current(spark, base, "messages")).drop("_rows")
    assert len(writes) > 4
    assert sorted(map(repr, counts.collect())) == sorted(map(repr, want.select(*counts.columns).collect()))


def test_account_counts_of_a_table_stored_in_several_files(spark, base):
    path = f"{run_folder(spark, 'folder')}/messages.parquet"
    rows = read_source(spark, base, "messages")
    rows.repartition(3).write.parquet(path)
    counts = streaming.account_daily_counts(spark, streaming.message_stream(spark, path, rows.schema), run_folder(spark, "s"))
    expected = streaming.account_daily_counts_of(read_current(spark, base, "messages")).drop("_rows")
    assert sorted(map(repr, counts.collect())) == sorted(map(repr, expected.collect()))


def test_template_counts_of_a_table_stored_in_several_files(spark, base):
    path = f"{run_folder(spark, 'folder')}/messages.parquet"
    rows = read_source(spark, base, "messages")
    rows.repartition(3).write.parquet(path)

    def resolve(stream):
        return stream.withColumn("ws_template_id", F.col("inbox_id").cast("string"))

    counts = streaming.template_status_counts(spark, streaming.message_stream(spark, path, rows.schema), resolve, run_folder(spark, "s"))
    expected = streaming.template_status_counts_of(resolve(read_current(spark, base, "messages"))).drop("_rows")
    assert sorted(map(repr, counts.collect())) == sorted(map(repr, expected.collect()))


def test_counts_before_anything_has_arrived(spark, base):
    path = run_folder(spark, "quiet")
    spark.range(0).write.parquet(path)
    none = streaming.message_stream(spark, path, read_source(spark, base, "messages").schema).filter("false")
    counts = streaming.account_daily_counts(spark, none, run_folder(spark, "s"))
    assert counts.columns == ["account_id", "day", "num_incoming", "num_outgoing", "num_messages"] and counts.count() == 0


def test_compaction_keeps_rows_and_layout(spark, base):
    root = run_folder(spark, "compact-test")
    msgs = read_source(spark, base, "messages").withColumn("load_month", month_key(F.col("partition_value")))
    msgs.repartition(20).write.partitionBy("load_month").parquet(f"{root}/src")
    out = compact_files(spark, f"{root}/src", f"{root}/dest", ["load_month"])
    assert sorted(map(repr, out.collect())) == sorted(map(repr, spark.read.parquet(f"{root}/src").collect()))
    before = spark.read.parquet(f"{root}/src").select(F.input_file_name()).distinct().count()
    after = out.select(F.input_file_name()).distinct().count()
    assert after < before
    assert sorted(os.listdir(f"{root}/src".replace("file:", ""))) == sorted(os.listdir(f"{root}/dest".replace("file:", "")))


def test_compaction_leaves_large_files_unread(spark):
    root = run_folder(spark, "compact-large")
    rows = spark.range(60_000).select("id", F.when(F.col("id") < 50_000, 1).otherwise(F.col("id") % 2).alias("month"))
    rows.filter("id < 50000").coalesce(1).write.partitionBy("month").parquet(f"{root}/src")
    rows.filter("id >= 50000").repartition(8).write.mode("append").partitionBy("month").parquet(f"{root}/src")
    out = compact_files(spark, f"{root}/src", f"{root}/dest", ["month"], target_bytes=100_000)
    files = {(r.month, r.file.rsplit("/month=", 1)[0].rsplit("/", 1)[1]): r.n for r in out.groupBy("month", F.input_file_name().alias("file")).agg(
        F.count("*").alias("n")).collect()}
    assert files == {(1, "src"): 50_000, (1, "dest"): 5_000, (0, "dest"): 5_000}
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, rows.collect()))


def test_merged_files_are_of_even_size(spark):
    # Made-up file sizes: 100 files of 30 bytes in each of 12 months and in the partition without one.
    small = spark.range(1_300).select(F.format_string("%05d", "id").alias("file"), F.lit(30).alias("length"), F.nullif(F.col("id") % 13, F.lit(0)).alias("month"))
    found = merged_files(small, ["month"], 300).join(small, "file").groupBy("_out").agg(F.sum("length").alias("n"), F.count_distinct("month").alias("months"))
    found = sorted(found.collect())
    assert [r["_out"] for r in found] == list(range(130))
    assert {r.n for r in found} == {300} and max(r.months for r in found) == 1


def test_compaction_writes_each_merged_file_in_a_task_of_its_own(spark):
    root = run_folder(spark, "compact-tasks")
    spark.range(40_000).withColumn("month", F.col("id") % 20).repartition(3).write.partitionBy("month").parquet(f"{root}/src")
    out = compact_files(spark, f"{root}/src", f"{root}/dest", ["month"])
    files = [r[0].rsplit("/part-", 1)[1].split("-")[0] for r in out.select(F.input_file_name()).distinct().collect()]
    assert len(files) == 20 and len(set(files)) == 20  # the number in a file's name is that of its task


def test_distinct_contacts_are_counted_in_sketches_that_start_small(spark):
    # Made-up messages: one day of 30,000 senders and 2,000 accounts with two senders each.
    rows = spark.range(34_000).select(
        F.lit(0).alias("message_type"), F.col("id").alias("sender_id"), F.lit(T(2024, 1, 1)).alias("created_at"),
        F.when(F.col("id") < 30_000, -1).otherwise(F.col("id") % 2_000).alias("account_id"))
    found = approx.approx_active_contacts_daily(rows)
    assert "ObjectHashAggregate" in found._jdf.queryExecution().executedPlan().toString()
    counts = {r.account_id: r.approx_active_contacts for r in found.collect()}
    assert abs(counts.pop(-1) - 30_000) < 1_500
    assert len(counts) == 2_000 and set(counts.values()) == {2}


def test_prices_in_minor_units_become_whole_units(spark):
    prices = spark.createDataFrame([(1_234_567, 0), (None, 5)], "marketing long, utility long")
    assert [tuple(r) for r in cleanse.from_minor_units(prices, ["marketing", "utility"]).collect()] == [(12.34567, 0.0), (None, 0.00005)]


def test_normalize_types_round_trip(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame(
        [(1, {"a": '{"x":1}', "b": "2"}, [1, 2], Decimal("1.5")), (2, None, None, None)],
        "id bigint, attrs map<string,string>, codes array<int>, amount decimal(12,8)",
    )
    out = normalize_types(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "string", "string", "decimal(12,8)"]
    rows = out.orderBy("id").collect()
    assert json.loads(rows[0]["attrs"]) == {"a": '{"x":1}', "b": "2"} and json.loads(rows[0]["codes"]) == [1, 2]
    assert rows[1]["attrs"] is None and rows[1]["codes"] is None


@pytest.fixture(scope="module")
def current(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return read_current(spark, base, "messages"), read_current(spark, base, "support_conversations")


def test_approx_active_contacts_within_bound(current):
    msgs, _ = current
    est = approx.approx_active_contacts_daily(msgs)
    exact = msgs.filter((F.col("message_type") == 0) & F.col("sender_id").isNotNull()).groupBy(
        "account_id", F.to_date("created_at").alias("day")).agg(F.count_distinct("sender_id").alias("n"))
    joined = exact.join(est, ["account_id", "day"], "full_outer").collect()
    assert all(r["n"] is not None and r["approx_active_contacts"] is not None for r in joined)
    assert all(abs(r["approx_active_contacts"] - r["n"]) <= max(0.05 * r["n"], 2) for r in joined)


def test_approx_quantiles_rank_bound(current):
    msgs, convs = current
    out = {r["account_id"]: r for r in approx.approx_conversation_length_quantiles(msgs, convs).collect()}
    lengths = msgs.groupBy("conversation_id").count().join(
        convs.select(F.col("id").alias("conversation_id"), "account_id"), "conversation_id").collect()
    by_account = {}
    for r in lengths:
        by_account.setdefault(r["account_id"], []).append(r["count"])
    for acc, values in by_account.items():
        values.sort()
        n = len(values)
        row = out[acc]
        assert row["num_conversations"] == n and row["p50_messages"] <= row["p90_messages"]
        for q, got in ((0.5, row["p50_messages"]), (0.9, row["p90_messages"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_approx_top_templates_thresholds(current):
    msgs, _ = current
    names = msgs.select(F.get_json_object("additional_attributes", "$.template_params.name").alias("n")).filter("n IS NOT NULL")
    total = names.count()
    exact = {r["n"]: r["count"] for r in names.groupBy("n").count().collect()}
    got = {r["template_name"]: r["approx_count"] for r in approx.approx_top_templates(msgs).collect()}
    assert all(name in got for name, c in exact.items() if c >= 0.01 * total)
    assert all(exact[name] >= 0.005 * total and abs(c - exact[name]) <= 0.001 * total for name, c in got.items())


def test_load_stamps_use_local_time(spark):
    from quayside.plans import ingest

    df = spark.createDataFrame([(1, "a")], "id bigint, name string")
    row = ingest.snapshot_load(df, T(2024, 4, 1, 0, 20)).first()
    assert row["partition_value"] == date(2024, 4, 1) and row["etl_inserted"] == T(2024, 4, 1, 7, 20)


def test_template_status_stream_equals_batch(spark, base):
    from quayside.plans import messages as messages_plan
    from quayside.plans import templates

    tpl = templates.infer_missing_templates(
        templates.listed_templates(read_source(spark, base, "channel_whatsapp"), read_source(spark, base, "inboxes")),
        read_current(spark, base, "messages"), read_source(spark, base, "inboxes"),
    ).cache()

    def resolve(df):
        return messages_plan.resolve_template(messages_plan.with_template_fields(df), tpl)

    folder = run_folder(spark, "changes")
    schema = _write_change_files(spark, folder, base, 3)
    got = streaming.template_status_counts(spark, streaming.message_stream(spark, folder, schema, 1), resolve,
                                           run_folder(spark, "s"))
    want = streaming.template_status_counts_of(resolve(read_current(spark, base, "messages"))).drop("_rows")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.select(*got.columns).collect()))


def test_csv_seed_round_trip(spark, tmp_path):
    import csv

    from quayside import schemas
    from quayside.sources.seeds import read_csv_seed

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = read_source(spark, base, "error_codes").collect()
    path = tmp_path / "error_code.csv"
    with open(path, "w", encoding="utf-8-sig", newline="") as fh:  # written with a byte-order mark
        writer = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        writer.writerow(["Code", "Type", "Description"])          # header names differ from the columns
        for r in rows:
            writer.writerow([r["code"], r["error_type"], r["description"]])
    got = read_csv_seed(spark, str(path), schemas.DIM_WS_ERROR_CODE).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, rows))
