"""Physical-plan checks: no pairwise or Python operators, filters pushed into scans, columns pruned."""

import os
from datetime import datetime

import pytest

from quayside import jobs
from quayside.plans import ingest
from quayside.plans.warehouse import Warehouse
from quayside.sources.tables import read_current, read_source

LAZY = [
    "latest_versions", "account_daily_activity_series", "failed_messages_by_error", "agent_weekly_activity",
    "monthly_active_agents", "conversation_status_summary", "agent_contact_reach_31d", "dormant_agents",
    "media_share_daily", "orphan_rows_report", "duplicate_versions_report", "late_arrival_report",
    "top_accounts_by_outgoing_month", "busiest_conversations", "template_catalog_conflicts",
    "contacts_without_conversations", "campaign_message_outcomes", "inbox_hourly_load", "message_status_transitions",
    "first_response_time", "message_error_codes", "message_template_params", "approx_active_contacts_daily",
    "approx_conversation_length_quantiles", "approx_top_templates", "contact_rate_market", "agent_first_reply_sla",
    "service_window_usage",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("name", LAZY)
def test_no_pairwise_or_python_operators(spark, sf, name):
    text = plan(getattr(jobs, name)(spark, sf))
    assert not [op for op in FORBIDDEN if op in text]


def test_audit_range_is_pushed_into_the_scan(spark, sf):
    df = ingest.audit_range(read_source(spark, sf, "messages"), datetime(2024, 3, 1), datetime(2024, 3, 31, 16))
    text = plan(df)
    assert "PushedFilters: [IsNotNull(updated_at), LessThanOrEqual(updated_at" in text
    assert "GreaterThan(updated_at" in text


def test_current_versions_read_only_needed_columns(spark, sf):
    text = plan(read_current(spark, sf, "messages").select("id", "status"))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "content" not in scan and "additional_attributes" not in scan
    assert "WindowGroupLimit" in text


def test_message_fact_bounds_the_scan(spark, sf):
    text = plan(Warehouse(spark, sf).message_rows(30))
    assert "GreaterThanOrEqual(updated_at" in text
