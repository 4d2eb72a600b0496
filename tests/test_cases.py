"""Hand-computed cases for merges, day boundaries, template identity, errors, prefixes and cleansing.

All rows here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions import cleanse
from quayside.functions.json import error_code, external_error
from quayside.operators.joins import match_longest_prefix, rate_codes
from quayside.operators.merge import upsert_mapped
from quayside.operators.quality import drop_null_columns
from quayside.operators.schema import evolve_to
from quayside.operators.versions import latest_versions
from quayside.plans import accounts, activity, dimensions, ingest, marts, messages, shred, templates

T = datetime

MESSAGE_COLS = (
    "id bigint, account_id bigint, inbox_id bigint, conversation_id bigint, sender_type string, sender_id bigint, "
    "message_type int, status int, private boolean, content string, additional_attributes string, "
    "content_attributes string, created_at timestamp_ntz, updated_at timestamp_ntz, partition_value date, "
    "etl_inserted timestamp_ntz"
)
CONV_COLS = (
    "id bigint, account_id bigint, inbox_id bigint, contact_id bigint, assignee_id bigint, display_id int, status int, "
    "priority int, created_at timestamp_ntz, updated_at timestamp_ntz, partition_value date, etl_inserted timestamp_ntz"
)
AU_COLS = (
    "id bigint, account_id bigint, user_id bigint, role int, active_at timestamp_ntz, created_at timestamp_ntz, "
    "updated_at timestamp_ntz, partition_value date, etl_inserted timestamp_ntz"
)


def message(id, ts, account=1, conv=1, sender=10, mtype=1, status=1, aa="{}", ca=None, sender_type="User",
            updated=None, inbox=1, loaded=None):
    up = updated or ts
    return (id, account, inbox, conv, sender_type, sender, mtype, status, False, "hi", aa, ca, ts, up,
            up.date(), loaded or up)


def conversation(id, account=1, contact=100, assignee=10):
    return (id, account, 1, contact, assignee, 1, 0, None, T(2024, 1, 1), T(2024, 1, 1), date(2024, 1, 1), T(2024, 1, 1))


def frame(spark, rows, cols):
    return spark.createDataFrame(rows, schemas.schema(cols))


# ---- merges ---------------------------------------------------------------------
def test_merge_keeps_null_updates_and_ignores_same_version(spark):
    tgt = frame(spark, [(1, "a", T(2024, 1, 1), T(2024, 1, 1)), (2, "b", T(2024, 1, 1), T(2024, 1, 1))],
                "id bigint, name string, created_at timestamp_ntz, updated_at timestamp_ntz")
    src = frame(spark, [(1, "new", T(2023, 1, 1), T(2024, 1, 1)), (2, None, T(2023, 1, 1), T(2024, 2, 1)),
                        (3, "c", T(2024, 3, 1), T(2024, 3, 1))], "id bigint, name string, created_at timestamp_ntz, updated_at timestamp_ntz")
    out = {r["id"]: r for r in dimensions.dim_account(tgt, src).collect()}
    assert out[1]["name"] == "a"                      # same updated_at: unchanged
    assert out[2]["name"] is None                     # update to NULL is stored
    assert out[2]["created_at"] == T(2024, 1, 1)      # created_at keeps its first value
    assert out[3]["name"] == "c"                      # new key inserted


def test_merge_rerun_changes_nothing(spark, base):
    from quayside.sources.tables import read_source

    src = read_source(spark, base, "contacts")
    first = dimensions.dim_contact(spark.createDataFrame([], schemas.DIM_CONTACT), src).cache()
    second = dimensions.dim_contact(first, src)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_frozen_active_at(spark):
    tgt = spark.createDataFrame([(1, 10, 0, T(2024, 1, 1), T(2024, 1, 1), T(2024, 1, 1))], schemas.DIM_ACCOUNT_USER)
    src = frame(spark, [(5, 1, 10, 1, T(2024, 2, 2), T(2024, 1, 1), T(2024, 2, 2), date(2024, 2, 2), T(2024, 2, 2))], AU_COLS)
    row = dimensions.dim_account_user(tgt, src).first()
    assert row["role"] == 1 and row["updated_at"] == T(2024, 2, 2) and row["active_at"] == T(2024, 1, 1)


def test_upsert_mapped_validates_and_updates(spark):
    tgt = frame(spark, [(2, "old", None)], "contact_id bigint, full_name string, phone string")
    src = frame(spark, [(2, "Ann", "+84"), (3, "Bo", None)], "id bigint, name string, phone_number string")
    args = (["contact_id"], ["id", "name", "phone_number"], ["contact_id", "full_name", "phone"])
    got = {r[0]: tuple(r) for r in upsert_mapped(tgt, src, *args, "update").collect()}
    assert got == {2: (2, "Ann", "+84"), 3: (3, "Bo", None)}
    kept = {r[0]: tuple(r) for r in upsert_mapped(tgt, src, *args, "ignore").collect()}
    assert kept[2] == (2, "old", None)
    with pytest.raises(ValueError):
        upsert_mapped(tgt, src, ["contact_id"], ["id", "name"], ["contact_id", "full_name", "phone"])
    with pytest.raises(ValueError):
        upsert_mapped(tgt, src, ["other"], *args[1:])
    with pytest.raises(ValueError):
        upsert_mapped(tgt, src, *args, "replace")


def test_latest_versions_null_updated_at_ranks_lowest(spark):
    rows = [message(1, T(2024, 1, 1), status=0, updated=T(2024, 1, 2)), message(1, T(2024, 1, 1), status=2)]
    df = frame(spark, rows, MESSAGE_COLS).withColumn(
        "updated_at", F.when(F.col("status") == 2, F.lit(None)).otherwise(F.col("updated_at")))
    once = latest_versions(df)
    assert once.first()["status"] == 0
    assert latest_versions(once).collect() == once.collect()


# ---- ingest -----------------------------------------------------------------------
def test_audit_range_bounds(spark):
    df = frame(spark, [(1, T(2024, 1, 1, 10)), (2, T(2024, 1, 1, 12)), (3, None)], "id bigint, updated_at timestamp_ntz")
    got = ingest.audit_range(df, T(2024, 1, 1, 10), T(2024, 1, 1, 12)).collect()
    assert [r["id"] for r in got] == [2]


def test_marks_roll_at_local_midnight():
    m = ingest.Marks()
    bounds = []
    for run in (T(2024, 1, 1, 16, 40), T(2024, 1, 1, 17, 0), T(2024, 1, 1, 17, 20)):
        bounds.append(m.lower_bound())
        m = m.advance(run)
    assert bounds == [None, T(2024, 1, 1, 16, 40), T(2024, 1, 1, 16, 40)]
    assert ingest.local_date(T(2024, 1, 1, 17, 0)) == date(2024, 1, 2)


def test_history_mode_keeps_one_row_per_load_day(spark):
    rows = [message(1, T(2024, 1, 1, 1), status=0), message(1, T(2024, 1, 1, 1), status=1, updated=T(2024, 1, 2, 2)),
            message(1, T(2024, 1, 1, 1), status=2, updated=T(2024, 1, 2, 3))]
    batch = ingest.with_run(ingest.captured_versions(frame(spark, rows, MESSAGE_COLS)))
    empty = spark.createDataFrame([], frame(spark, rows, MESSAGE_COLS).schema)
    out = ingest.incremental_history(empty, batch).collect()
    assert sorted((r["partition_value"], r["status"]) for r in out) == [(date(2024, 1, 1), 0), (date(2024, 1, 2), 2)]


def test_run_time_rounds_up_to_the_cadence(spark):
    df = frame(spark, [(T(2024, 1, 1, 16, 40),), (T(2024, 1, 1, 16, 40, 0, 1),), (T(2024, 1, 1, 23, 59, 59),)],
               "t timestamp_ntz")
    got = [r[0] for r in df.select(ingest.run_time(F.col("t"))).collect()]
    assert got == [T(2024, 1, 1, 16, 40), T(2024, 1, 1, 17, 0), T(2024, 1, 2, 0, 0)]


def test_schema_evolution_appends_and_keeps(spark):
    target = frame(spark, [], "id bigint, legacy string, name string").schema
    src = frame(spark, [(1, "a", "x")], "id bigint, name string, extra string")
    out = evolve_to(src, target)
    assert out.columns == ["id", "legacy", "name", "extra"]
    assert tuple(out.first()) == (1, None, "a", "x")


# ---- account measures and activity -----------------------------------------------------
def _activity_inputs(spark, msgs, convs=None, members=None):
    m = frame(spark, msgs, MESSAGE_COLS)
    c = frame(spark, convs or [conversation(1)], CONV_COLS)
    au = frame(spark, members or [(1, 1, 10, 0, None, T(2024, 1, 1), T(2024, 1, 1), date(2024, 1, 1), T(2024, 1, 1))], AU_COLS)
    return au, m, c


def test_distinct_active_users_is_exact(spark):
    members = [(1, 1, 10, 0, T(2024, 3, 31, 5), T(2024, 1, 1), T(2024, 1, 1), date(2024, 1, 1), T(2024, 1, 1)),
               (2, 1, 11, 0, T(2024, 3, 31, 6), T(2024, 1, 1), T(2024, 1, 1), date(2024, 1, 1), T(2024, 1, 1))]
    au, m, c = _activity_inputs(spark, [message(1, T(2024, 3, 1))], members=members)
    contacts = frame(spark, [(100, 1, "n", None, None, None, None, None, None, T(2024, 1, 1), T(2024, 1, 1),
                              date(2024, 1, 1), T(2024, 1, 1))],
                     "id bigint, account_id bigint, name string, middle_name string, last_name string, email string, "
                     "phone_number string, location string, country_code string, created_at timestamp_ntz, "
                     "updated_at timestamp_ntz, partition_value date, etl_inserted timestamp_ntz")
    inboxes = frame(spark, [(1, 1, 1, "x", "Channel::Api", T(2024, 1, 1), T(2024, 1, 1), date(2024, 1, 1), T(2024, 1, 1))],
                    "id bigint, account_id bigint, channel_id bigint, name string, channel_type string, "
                    "created_at timestamp_ntz, updated_at timestamp_ntz, partition_value date, etl_inserted timestamp_ntz")
    row = accounts.fct_account_agg(au, contacts, inboxes, m, c, date(2024, 3, 31)).first()
    assert row["num_active_users"] == 2 and row["num_users"] == 2
    assert row["num_outcoming_messages"] == 0                      # quiet on the day, still reported
    no_inbox = accounts.fct_account_agg(au, contacts, inboxes.limit(0), m, c, date(2024, 3, 31))
    assert no_inbox.count() == 0


def test_local_midnight_and_spine(spark):
    members = [(1, 1, 10, 0, None, T(2024, 1, 5), T(2024, 1, 5), date(2024, 1, 5), T(2024, 1, 5)),
               (2, 1, 11, 0, None, T(2024, 1, 11, 2), T(2024, 1, 11), date(2024, 1, 11), T(2024, 1, 11))]
    au, m, c = _activity_inputs(spark, [message(1, T(2024, 1, 10, 17))], members=members)
    daily = activity.fct_active_users_daily(au, m, c, T(2024, 1, 11, 16))
    rows = {(r["user_id"], r["date_id"]): r for r in daily.collect()}
    assert rows[(10, 20240111)]["is_active_today"] == 1 and rows[(10, 20240111)]["num_messages"] == 1
    assert rows[(10, 20240110)]["num_messages"] == 0
    assert not [k for k in rows if k[0] == 11]                     # joined today: no row yet


def test_weekly_window_is_eight_days(spark):
    au, m, c = _activity_inputs(spark, [message(1, T(2024, 3, 24, 3))])
    as_of = T(2024, 3, 31, 16)
    daily = activity.fct_active_users_daily(au, m, c, as_of)
    row = activity.fct_active_users_cumulated(daily, as_of).first()
    assert row["is_weekly_active"] == 1 and row["is_daily_active"] == 0
    assert row["num_messages_7d"] == 0 and row["num_messages_30d"] == 1
    assert len(row["message_array"].split(", ")) == 31
    assert row["is_monthly_active"] == 1


def test_backfill_of_one_day_equals_the_daily_job(spark, base):
    from quayside.sources.tables import read_current, read_source

    daily = activity.fct_active_users_daily(read_source(spark, base, "account_users"), read_current(spark, base, "messages"),
                                            read_current(spark, base, "support_conversations"), T(2024, 3, 31, 16))
    report_days = [T(2024, 3, 1, 16), T(2024, 3, 17, 16), T(2024, 3, 31, 16)]
    many = activity.cumulated_for_days(daily, report_days).cache()
    for as_of in report_days:
        # The daily job as it would have run on that day, then its cumulated rows.
        that_day = activity.fct_active_users_daily(
            read_source(spark, base, "account_users"), read_current(spark, base, "messages"),
            read_current(spark, base, "support_conversations"), as_of)
        one = activity.fct_active_users_cumulated(that_day, as_of)
        got = many.filter(F.col("etl_inserted") == F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
        assert sorted(map(repr, one.collect())) == sorted(map(repr, got.collect())), as_of


# ---- templates, errors, prefixes, cost ----------------------------------------------------
CHANNEL_COLS = "id bigint, account_id bigint, message_templates string"
INBOX_COLS = "id bigint, account_id bigint, channel_id bigint, channel_type string"


def test_template_id_compared_as_text(spark):
    tpl = '[{"id":"10","name":"w","status":"APPROVED","category":"MARKETING","language":"en"},' \
          '{"id":"9","name":"w","status":"APPROVED","category":"MARKETING","language":"en"}]'
    ch = frame(spark, [(1, 1, tpl)], CHANNEL_COLS)
    ib = frame(spark, [(7, 1, 1, "Channel::Whatsapp")], INBOX_COLS)
    assert [r["id"] for r in templates.listed_templates(ch, ib).collect()] == ["9"]


def test_inferred_template_is_shared_across_inboxes(spark):
    aa = '{"template_params":{"name":"adhoc"}}'
    msgs = frame(spark, [message(1, T(2024, 3, 30), aa=aa, inbox=1), message(2, T(2024, 3, 30), aa=aa, inbox=2, conv=2)],
                 MESSAGE_COLS)
    ib = frame(spark, [(1, 1, 1, "Channel::Api"), (2, 1, 2, "Channel::Api")], INBOX_COLS)
    dim = spark.createDataFrame([], schemas.DIM_WS_TEMPLATE)
    tpl = templates.infer_missing_templates(dim, msgs, ib)
    rows = tpl.collect()
    assert len(rows) == 1 and rows[0]["category"] == "UTILITY" and rows[0]["language"] == "en"
    fields = messages.with_template_fields(msgs)
    resolved = {r["id"]: r["ws_template_id"] for r in messages.resolve_template(fields, tpl).collect()}
    assert resolved[1] == resolved[2] == rows[0]["id"]


def test_error_encodings(spark):
    texts = ['"{\\"external_error\\":\\"131053: upload\\"}"', '{"external_error":"999: x"}',
             '"{\\"external_error\\":\\"provider timeout\\"}"', '{"external_error": "470: trunc', None]
    df = frame(spark, [(i, t) for i, t in enumerate(texts)], "id bigint, content_attributes string")
    got = [(r[0], r[1]) for r in df.select(external_error().isNotNull(), error_code(external_error())).orderBy("id").collect()]
    assert got == [(True, 131053), (True, 999), (True, None), (False, None), (False, None)]


def test_late_failure_updates_the_fact(spark):
    row = (1, 10, 1, 1, 1, 100, None, None, 0, None, 1, 1, 0, T(2024, 3, 1), T(2024, 3, 1), date(2024, 3, 1))
    later = row[:7] + (131053,) + row[8:11] + (3,) + row[12:14] + (T(2024, 3, 2), date(2024, 3, 2))
    tgt = spark.createDataFrame([row], schemas.FCT_MESSAGE)
    out = messages.merge_messages(tgt, spark.createDataFrame([later], schemas.FCT_MESSAGE)).collect()
    assert len(out) == 1 and out[0]["ws_error_code"] == 131053 and out[0]["status"] == 3


def test_longest_prefix(spark):
    prices = frame(spark, [("A", 0.1, "+1"), ("B", 0.2, "+12, +13")], "market string, marketing double, phone_code string")
    people = frame(spark, [(1, "+125000"), (2, "+19000"), (3, "+9000"), (4, None)], "contact_id bigint, phone_number string")
    got = {r["contact_id"]: (r["market"], r["code"])
           for r in match_longest_prefix(people, "contact_id", "phone_number", rate_codes(prices), "code", 3, ["market"]).collect()}
    assert got == {1: ("B", "+12"), 2: ("A", "+1")}


def test_billable_cost(spark):
    fct = spark.createDataFrame(
        [(i, 10, 1, 1, 1, 100, None, None, 0, "t1", 3, s, 0, T(2024, 3, 1), T(2024, 3, 1), date(2024, 3, 1))
         for i, s in enumerate([0, 1, 2, 3])], schemas.FCT_MESSAGE)
    tpl = frame(spark, [("t1", "MARKETING")], "id string, category string")
    markets = frame(spark, [(100, "+1", "A", 0.05, None, None, None, None, "+1")],
                    "contact_id bigint, phone_number string, market string, marketing double, utility double, "
                    "authentication double, authentication_international double, service double, matched_code string")
    row = marts.cube_ws_template_status(fct, tpl, markets, T(2024, 3, 31, 16)).first()
    assert (row["num_sent"], row["num_delivered"], row["num_read"]) == (1, 1, 1)
    assert row["total_cost"] == pytest.approx(0.10)


def test_calendar_first_day(spark):
    row = dimensions.calendar(spark, date(2010, 1, 1), date(2010, 1, 1)).first()
    assert (row["day_of_week"], row["week_of_year"], row["week_start_id"], row["week_end_id"]) == (5, 53, 20091228, 20100103)
    assert (row["quarter"], row["unix_timestamp"]) == ("2010Q1", 1262304000)
    assert dimensions.calendar(spark).count() == 7670


# ---- cleansing ------------------------------------------------------------------------
def test_clean_text(spark):
    df = frame(spark, [(1, "  ß a "), (2, "null"), (3, "   "), (4, "Null"), (5, None)], "id bigint, v string")
    got = [r[1] for r in df.select("id", cleanse.clean_text(F.col("v"))).orderBy("id").collect()]
    assert got == ["SS A", None, "", "NULL", None]


def test_lenient_numbers(spark):
    df = frame(spark, [(" 12 ", "True"), ("x", "1.5"), ("0", "0.5"), (None, None)], "c string, p string")
    got = [tuple(r) for r in df.select(cleanse.lenient_int(F.col("c")), cleanse.flag(F.col("p"))).collect()]
    assert got == [(12, 1), (-999, 1), (0, 0), (-999, 0)]


def test_drop_null_columns(spark):
    df = frame(spark, [(1, None, ""), (2, None, None)], "id bigint, a string, b string")
    assert drop_null_columns(df).columns == ["id", "b"]
    empty = df.limit(0)
    assert drop_null_columns(empty).columns == ["id", "a", "b"]


def test_fill_sentinels(spark):
    df = frame(spark, [(None, None, None, None, None)], "a bigint, b double, c string, d boolean, e date")
    assert tuple(cleanse.fill_sentinels(df).first()) == (-999, -999.0, "Unknown", False, date(1000, 10, 10))


def test_rows_at_key_max_keeps_ties(spark):
    from quayside.operators.versions import rows_at_global_max, rows_at_key_max

    df = frame(spark, [(1, T(2024, 1, 2), "a"), (1, T(2024, 1, 2), "b"), (1, T(2024, 1, 1), "c"), (2, T(2024, 1, 1), "d")],
               "k bigint, ts timestamp_ntz, v string")
    assert sorted(r["v"] for r in rows_at_key_max(df, ["k"], "ts").collect()) == ["a", "b", "d"]
    assert sorted(r["v"] for r in rows_at_global_max(df, ["ts"]).collect()) == ["a", "b"]


def test_text_after_a_json_value_makes_it_malformed(spark):
    texts = ['{"external_error":"470: x"} junk', '"{\\"external_error\\":\\"470: x\\"} junk"', '{"external_error":"470: x"} ']
    df = spark.createDataFrame(list(enumerate(texts)), "id int, content_attributes string")
    assert [r[0] for r in df.orderBy("id").select(external_error()).collect()] == [None, None, "470: x"]


def test_only_whole_template_lists_count(spark):
    texts = ['[{"id":"7"}]', '[{"id":"7"}] junk', '{"id":"7"}', "[]", None]
    channels = spark.createDataFrame([(i, 1, t) for i, t in enumerate(texts)], "id int, account_id int, message_templates string")
    assert [r.channel_id for r in templates.channel_template_elements(channels).collect()] == [0]


def test_header_parameters_need_not_be_objects(spark):
    text = '{"template_params":{"name":"a","header_params":["u","v"]}}'
    found = shred.message_template_params(spark.createDataFrame([(1, 2, text)], "id int, inbox_id int, additional_attributes string"))
    assert [r.num_header_params for r in found.collect()] == [2]
