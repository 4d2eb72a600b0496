"""Reports compared with their reference SQL over the sf0.01 tables."""

import pytest

from compare import assert_same
from quayside import jobs
from quayside.functions import cleanse
from quayside.operators import quality
from quayside.plans import reports

CASES = {
    "account_daily_activity_series": reports.ACCOUNT_DAILY_ACTIVITY_SERIES_SQL,
    "failed_messages_by_error": reports.FAILED_MESSAGES_BY_ERROR_SQL,
    "conversation_status_summary": reports.CONVERSATION_STATUS_SUMMARY_SQL,
    "media_share_daily": reports.MEDIA_SHARE_DAILY_SQL,
    "inbox_hourly_load": reports.INBOX_HOURLY_LOAD_SQL,
    "message_error_codes": reports.MESSAGE_ERROR_CODES_SQL,
    "top_accounts_by_outgoing_month": reports.TOP_ACCOUNTS_BY_OUTGOING_MONTH_SQL,
    "busiest_conversations": reports.BUSIEST_CONVERSATIONS_SQL,
    "contacts_without_conversations": reports.CONTACTS_WITHOUT_CONVERSATIONS_SQL,
    "agent_weekly_activity": reports.AGENT_WEEKLY_ACTIVITY_SQL,
    "monthly_active_agents": reports.MONTHLY_ACTIVE_AGENTS_SQL,
    "agent_contact_reach_31d": reports.AGENT_CONTACT_REACH_31D_SQL,
    "dormant_agents": reports.DORMANT_AGENTS_SQL,
    "message_status_transitions": reports.MESSAGE_STATUS_TRANSITIONS_SQL,
    "duplicate_versions_report": reports.DUPLICATE_VERSIONS_REPORT_SQL,
    "late_arrival_report": reports.LATE_ARRIVAL_REPORT_SQL,
    "first_response_time": reports.FIRST_RESPONSE_TIME_SQL,
    "template_catalog_conflicts": reports.TEMPLATE_CATALOG_CONFLICTS_SQL,
    "campaign_message_outcomes": reports.CAMPAIGN_MESSAGE_OUTCOMES_SQL,
    "orphan_rows_report": reports.ORPHAN_ROWS_REPORT_SQL,
    "agent_first_reply_sla": reports.AGENT_FIRST_REPLY_SLA_SQL,
    "service_window_usage": reports.SERVICE_WINDOW_USAGE_SQL,
    "clean_text_columns": cleanse.CLEAN_TEXT_COLUMNS_SQL,
    "campaign_date_keys": cleanse.CAMPAIGN_DATE_KEYS_SQL,
    "drop_null_columns": quality.DROP_NULL_ATTACHMENT_COLUMNS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, base, name):
    assert_same(getattr(jobs, name)(spark, base), base, CASES[name])


NEAREST_REPLY_SQL = """WITH m AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY id
  ORDER BY updated_at DESC NULLS LAST, etl_inserted DESC) AS _rn FROM messages) WHERE _rn = 1),
c AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY id
  ORDER BY updated_at DESC NULLS LAST, etl_inserted DESC) AS _rn FROM support_conversations) WHERE _rn = 1),
j AS (SELECT m.* FROM m JOIN c ON m.conversation_id = c.id),
s AS (SELECT * FROM j WHERE json_valid(additional_attributes)
      AND TRY_CAST(trim(additional_attributes::JSON ->> '$.campaign_id') AS BIGINT) IN (SELECT id FROM campaigns)),
r AS (SELECT s.id AS message_id, i.id AS reply_id, i.created_at AS reply_at,
        row_number() OVER (PARTITION BY s.id ORDER BY i.created_at, i.id) AS _r
      FROM s JOIN j i ON i.conversation_id = s.conversation_id AND i.message_type = 0
        AND i.created_at > s.created_at)
SELECT s.id AS message_id, r.reply_id AS nearest_replied_id, r.reply_at AS nearest_replied_created_at
FROM s LEFT JOIN r ON r.message_id = s.id AND r._r = 1"""


def test_nearest_campaign_reply_matches_brute_force(spark, base):
    rows = jobs.campaign_transaction(spark, base).select("message_id", "nearest_replied_id", "nearest_replied_created_at")
    assert_same(rows, base, NEAREST_REPLY_SQL)


@pytest.mark.parametrize("name", ["convert_units", "inbox_hourly_load", "agent_weekly_activity", "late_arrival_report"])
def test_results_do_not_depend_on_the_session_time_zone(spark, base, name):
    from quayside.plans import shred

    sql = {"convert_units": shred.CONVERT_UNITS_SQL}.get(name) or CASES[name]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(getattr(jobs, name)(spark, base), base, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
