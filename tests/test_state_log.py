"""Reports on conversation states and contact lives, against reference SQL and hand-made cases."""

from datetime import date, datetime

import pytest

from compare import assert_same
from quayside import jobs
from quayside.plans import contact_history, state_log

CASES = {
    "agent_workload_balance": state_log.AGENT_WORKLOAD_BALANCE_SQL,
    "inbox_backlog_daily": state_log.INBOX_BACKLOG_DAILY_SQL,
    "conversation_resolution_report": state_log.CONVERSATION_RESOLUTION_SQL,
    "contact_lifetime_summary": contact_history.CONTACT_LIFETIME_SQL,
}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_reference_sql(spark, base, name):
    assert_same(getattr(jobs, name)(spark, base), base, CASES[name])


def log(spark, rows):
    """Log rows (id, conversation, inbox, status, agent, time) of account 1."""
    schema = "id long, conversation_id long, inbox_id long, status int, assignee_id long, created_at timestamp_ntz, account_id long"
    return spark.createDataFrame([(*r[:5], datetime.fromisoformat(r[5]), 1) for r in rows], schema)


def test_a_reopened_conversation_counts_again_but_takes_its_first_resolution_once(spark):
    rows = log(spark, [
        (1, 7, 3, 0, None, "2024-01-01 00:00"),
        (2, 7, 3, 0, 5, "2024-01-01 01:00"),  # only the agent changes
        (3, 7, 3, 1, 5, "2024-01-01 06:00"),
        (3, 7, 3, 1, 5, "2024-01-01 06:00"),  # a copy
        (4, 7, 3, 1, 6, "2024-01-01 07:00"),  # still resolved
        (5, 7, 3, 3, 6, "2024-01-31 18:00"),  # reopened, already February at UTC+7
        (6, 7, 3, 1, 6, "2024-02-01 09:00"),
        (7, 8, 3, 1, None, "2024-01-05 00:00"),  # resolved from the start
    ])
    found = {tuple(r) for r in state_log.conversation_resolution_report(rows).collect()}
    assert found == {(3, 202401, 2, 0, 3.0), (3, 202402, 1, 1, None)}


def test_a_wait_runs_over_unbroken_states_and_counts_on_every_day(spark):
    rows = log(spark, [
        (1, 7, 3, 0, None, "2024-01-01 16:00"),
        (2, 7, 4, 0, None, "2024-01-02 17:00"),  # moved to another inbox at a day's end, still waiting
        (3, 7, 4, 0, 9, "2024-01-04 10:00"),
        (4, 7, 4, 2, 9, "2024-01-05 18:00"),
        (5, 8, 3, 0, None, "2024-01-02 16:59:59.5"),
    ])
    found = {(r.inbox_id, r.day.day): tuple(r)[2:] for r in state_log.inbox_backlog_daily(rows, date(2024, 1, 1), date(2024, 1, 6)).collect()}
    hour = 3600.0
    assert found == {
        (3, 1): (1, 1, hour), (3, 2): (2, 2, 25 * hour), (3, 3): (1, 1, 24 * hour + 0.5), (3, 4): (1, 1, 48 * hour + 0.5),
        (3, 5): (1, 1, 72 * hour + 0.5), (3, 6): (1, 1, 96 * hour + 0.5),
        (4, 3): (1, 1, 49 * hour), (4, 4): (1, 0, None), (4, 5): (1, 0, None),
    }
    load = state_log.agent_workload_balance(rows, date(2024, 1, 5), date(2024, 1, 6)).collect()
    assert [tuple(r) for r in load] == [(1, date(2024, 1, 5), 9, 1, 1, 1, 0)]
