"""Facts, marts and template reports compared with their reference SQL over the sf0.01 tables."""

import pytest

from compare import assert_same
from quayside import jobs
from quayside.plans import accounts, activity, marts, reports

CASES = {
    "build_fct_account_agg": accounts.FCT_ACCOUNT_AGG_SQL,
    "backfill_account_agg": accounts.BACKFILL_ACCOUNT_AGG_SQL,
    "cube_account": accounts.CUBE_ACCOUNT_SQL,
    "build_fct_active_users_daily": activity.FCT_ACTIVE_USERS_DAILY_SQL,
    "build_fct_active_users_cumulated": activity.FCT_ACTIVE_USERS_CUMULATED_SQL,
    "cube_active_users_today": activity.CUBE_ACTIVE_USERS_TODAY_SQL,
    "cube_active_users_cumulated": activity.CUBE_ACTIVE_USERS_CUMULATED_SQL,
    "contact_rate_market": marts.CONTACT_RATE_MARKET_SQL,
    "cube_ws_template_status": marts.CUBE_WS_TEMPLATE_STATUS_SQL,
    "template_delivery_funnel": reports.TEMPLATE_DELIVERY_FUNNEL_SQL,
    "template_cost_by_market_month": reports.TEMPLATE_COST_BY_MARKET_MONTH_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_fact_matches_sql(spark, base, name):
    assert_same(getattr(jobs, name)(spark, base), base, CASES[name])
