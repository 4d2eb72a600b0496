"""Warehouse models on a fresh store compared with their reference SQL over the sf0.01 tables."""

import pytest

from compare import assert_same
from quayside import jobs
from quayside.plans import dimensions, messages, templates

CASES = {
    "build_dim_account": dimensions.DIM_ACCOUNT_SQL,
    "build_dim_user": dimensions.DIM_USER_SQL,
    "build_dim_contact": dimensions.DIM_CONTACT_SQL,
    "build_dim_channel_whatsapp": dimensions.DIM_CHANNEL_WHATSAPP_SQL,
    "build_dim_inbox": dimensions.DIM_INBOX_SQL,
    "build_dim_campaign": dimensions.DIM_CAMPAIGN_SQL,
    "build_dim_account_user": dimensions.DIM_ACCOUNT_USER_SQL,
    "load_error_code_seed": dimensions.DIM_WS_ERROR_CODE_SQL,
    "load_template_price_seed": dimensions.DIM_WS_TEMPLATE_PRICE_SQL,
    "build_dim_ws_template": templates.LISTED_TEMPLATES_SQL,
    "infer_missing_templates": templates.INFERRED_TEMPLATES_SQL,
    "build_fct_message": messages.FCT_MESSAGE_SQL,
    "build_fct_conversation": messages.FCT_CONVERSATION_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_model_matches_sql(spark, base, name):
    assert_same(getattr(jobs, name)(spark, base), base, CASES[name])
