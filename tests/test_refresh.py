"""Whole refreshes: counts agree with the individual builders and a rerun changes nothing."""

import os

from quayside import jobs
from quayside.plans.warehouse import STAR_TABLES, Warehouse
from quayside.session import run_folder

BUILDERS = {
    "dim_date": None,
    "dim_ws_error_code": jobs.load_error_code_seed,
    "dim_ws_template_price": jobs.load_template_price_seed,
    "dim_user": jobs.build_dim_user,
    "dim_account": jobs.build_dim_account,
    "dim_account_user": jobs.build_dim_account_user,
    "dim_contact": jobs.build_dim_contact,
    "dim_channel_whatsapp": jobs.build_dim_channel_whatsapp,
    "dim_inbox": jobs.build_dim_inbox,
    "dim_campaign": jobs.build_dim_campaign,
    "dim_ws_template": jobs.infer_missing_templates,
    "fct_message": jobs.build_fct_message,
    "fct_conversation": jobs.build_fct_conversation,
    "fct_account_agg": jobs.build_fct_account_agg,
    "fct_active_users_daily": jobs.build_fct_active_users_daily,
    "fct_active_users_cumulated": jobs.build_fct_active_users_cumulated,
}


def test_star_schema_counts_and_rerun(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    wh = Warehouse(spark, base, root=run_folder(spark, "refresh-test"))
    first = {r["table_name"]: r["row_count"] for r in wh.star_schema_refresh().collect()}
    assert list(first) == list(STAR_TABLES)
    assert first["dim_date"] == 7670
    for name, builder in BUILDERS.items():
        if builder is not None:
            assert first[name] == builder(spark, base).count(), name
    snapshot = {name: sorted(map(repr, wh.store.read(name).collect())) for name in ("dim_contact", "fct_message", "dim_ws_template")}
    again = Warehouse(spark, base, root=wh.store.root)
    second = {r["table_name"]: r["row_count"] for r in again.star_schema_refresh().collect()}
    assert second == first
    for name, rows in snapshot.items():
        assert sorted(map(repr, again.store.read(name).collect())) == rows, name


def test_end_to_end_rerun_changes_nothing(spark):
    from datetime import datetime

    from quayside.plans import pipeline
    from quayside.sources.store import TableStore

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    root = run_folder(spark, "e2e-test")
    as_of = datetime(2024, 3, 31, 16, 0)
    first = sorted(map(tuple, pipeline.end_to_end_refresh(spark, base, as_of, root).collect()))
    assert {r[0] for r in first} == {"bronze", "star_schema", "mart"} and len(first) == 34
    bronze = TableStore(spark, f"{root}/bronze")
    star = TableStore(spark, f"{root}/warehouse")
    before = {
        "bronze": sorted(map(repr, bronze.read("messages.parquet").collect())),
        "fct_message": sorted(map(repr, star.read("fct_message").collect())),
        "dim_contact": sorted(map(repr, star.read("dim_contact").collect())),
    }
    second = sorted(map(tuple, pipeline.end_to_end_refresh(spark, base, as_of, root).collect()))
    assert second == first
    assert sorted(map(repr, bronze.read("messages.parquet").collect())) == before["bronze"]
    assert sorted(map(repr, star.read("fct_message").collect())) == before["fct_message"]
    assert sorted(map(repr, star.read("dim_contact").collect())) == before["dim_contact"]
