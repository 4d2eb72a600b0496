"""Operational reports over the current versions of the support tables.

Every report is a pure function of DataFrames. Grouping happens on the report's
own keys with partial (map-side) aggregation; windows are only used on entity
keys or on already-aggregated rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import (
    BUSINESS_UTC_OFFSET_HOURS,
    iso_week_start,
    local_date,
    local_day,
    month_id,
    seconds_between,
    shift_hours,
)
from quayside.functions.json import ERROR_CODE_SQL, EXTERNAL_ERROR_SQL, error_code, external_error, integer_text
from quayside.operators.joins import day_spine, exists_flag, first_by_max, last_event_before
from quayside.operators.versions import CURRENT_CONTACTS_SQL, CURRENT_CONVERSATIONS_SQL, CURRENT_MESSAGES_SQL
from quayside.plans.accounts import joined_messages, message_day_measures
from quayside.plans.marts import priced_template_messages
from quayside.plans.templates import WHATSAPP_CHANNEL_TYPE, channel_template_elements

PERIOD_START = date(2024, 1, 1)
PERIOD_END = date(2024, 3, 31)
AGENT_SENDER_TYPE = "User"


def agent_messages(joined: DataFrame) -> DataFrame:
    """Outgoing messages written by an agent."""
    return joined.filter(
        (F.col("message_type") == 1) & (F.col("sender_type") == AGENT_SENDER_TYPE) & F.col("sender_id").isNotNull()
    )


def account_daily_activity_series(
    messages: DataFrame, conversations: DataFrame, start: date = PERIOD_START, end: date = PERIOD_END
) -> DataFrame:
    """A dense (account, UTC day) series of message measures for every account with joined messages."""
    joined = joined_messages(messages, conversations)
    per_day = message_day_measures(joined.filter(F.to_date("created_at").between(start, end)), F.to_date("created_at"))
    accounts = joined.select("account_id").distinct()
    spine = day_spine(accounts, F.lit(start), F.lit(end))
    out = spine.join(per_day, ["account_id", "day"], "left")
    measures = ["num_incoming", "num_outgoing", "num_failed_outgoing", "num_active_contacts", "num_active_conversations"]
    return out.select("account_id", "day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in measures])


def failed_messages_by_error(messages: DataFrame, error_codes: DataFrame) -> DataFrame:
    """Failed outgoing messages per account, UTC day and provider error code, with the error type."""
    err = external_error("content_attributes")
    failed = messages.filter((F.col("message_type") == 1) & err.isNotNull()).select(
        "account_id", F.to_date("created_at").alias("day"), error_code(err).alias("error_code")
    )
    counts = failed.groupBy("account_id", "day", "error_code").agg(F.count(F.lit(1)).alias("num_failed"))
    types = F.broadcast(error_codes.select(F.col("code").alias("error_code"), "error_type"))
    return counts.join(types, "error_code", "left").select("account_id", "day", "error_code", "error_type", "num_failed")


def template_delivery_funnel(fct_rows: DataFrame, templates: DataFrame) -> DataFrame:
    """Per template over the whole period: status counts, errors and the read share."""
    m = fct_rows.filter(F.col("ws_template_id").isNotNull())
    s = F.col("status")
    out = m.groupBy("ws_template_id").agg(
        F.count(F.lit(1)).alias("num_messages"),
        F.count_if(s == 0).alias("num_sent"),
        F.count_if(s == 1).alias("num_delivered"),
        F.count_if(s == 2).alias("num_read"),
        F.count_if(s == 3).alias("num_failed"),
        F.count_if(F.col("ws_error_code").isNotNull()).alias("num_with_error"),
    )
    cats = templates.select(F.col("id").alias("ws_template_id"), "category")
    out = out.join(cats, "ws_template_id", "left")
    return out.select(
        "ws_template_id", "category", "num_messages", "num_sent", "num_delivered", "num_read", "num_failed",
        "num_with_error", (F.col("num_read") / F.col("num_messages")).alias("read_share"),
    )


def template_cost_by_market_month(fct_rows: DataFrame, templates: DataFrame, markets: DataFrame) -> DataFrame:
    """Template spend per rate-card market and UTC month, rounded once at the end."""
    m = priced_template_messages(fct_rows, templates, markets)
    billable = F.col("status").isin(1, 2)
    cost = F.when(billable, F.coalesce(F.col("price").cast("decimal(20,10)"), F.lit(0)))
    m = m.withColumn("month_id", month_id(F.to_date("created_at")))
    out = m.groupBy("market", "month_id").agg(
        F.count(F.lit(1)).alias("num_messages"),
        F.count_if(billable).alias("num_billable"),
        F.coalesce(F.sum(cost), F.lit(0)).alias("_cost"),
    )
    return out.select("market", "month_id", "num_messages", "num_billable", F.round("_cost", 5).cast("double").alias("total_cost"))


def agent_weekly_activity(
    messages: DataFrame, conversations: DataFrame, hours: int = BUSINESS_UTC_OFFSET_HOURS
) -> DataFrame:
    """Each agent's outgoing messages, contacts and active days per account and business week."""
    m = agent_messages(joined_messages(messages, conversations)).withColumn("day", local_day(F.col("created_at"), hours))
    m = m.withColumn("week_start", iso_week_start(F.col("day")))
    return m.groupBy(F.col("sender_id").alias("user_id"), "account_id", "week_start").agg(
        F.count(F.lit(1)).alias("num_messages"),
        F.count_distinct("contact_id").alias("num_contacts"),
        F.count_distinct("day").cast("int").alias("active_days"),
    )


def monthly_active_agents(
    messages: DataFrame, conversations: DataFrame, account_users: DataFrame, hours: int = BUSINESS_UTC_OFFSET_HOURS
) -> DataFrame:
    """Active agents per account and business month against the account's membership."""
    m = agent_messages(joined_messages(messages, conversations))
    m = m.withColumn("month_id", month_id(local_day(F.col("created_at"), hours)))
    active = m.groupBy("account_id", "month_id").agg(F.count_distinct("sender_id").alias("num_active_agents"))
    members = account_users.groupBy("account_id").agg(F.count_distinct("user_id").alias("num_members"))
    out = active.join(members, "account_id", "left").withColumn("num_members", F.coalesce("num_members", F.lit(0)))
    share = F.when(F.col("num_members") > 0, F.col("num_active_agents") / F.col("num_members"))
    return out.select("account_id", "month_id", "num_active_agents", F.col("num_members").cast("bigint"), share.alias("active_share"))


def conversation_status_summary(conversations: DataFrame) -> DataFrame:
    """Current conversations per account, inbox and status."""
    return conversations.groupBy("account_id", "inbox_id", "status").agg(
        F.count(F.lit(1)).alias("num_conversations"),
        F.count_if(F.col("assignee_id").isNull()).alias("num_unassigned"),
        F.count_distinct("contact_id").alias("num_contacts"),
    )


def membership_pairs(account_users: DataFrame) -> DataFrame:
    return account_users.filter(F.col("account_id").isNotNull() & F.col("user_id").isNotNull()).select(
        "user_id", "account_id"
    ).distinct()


def agent_contact_reach_31d(
    account_users: DataFrame,
    messages: DataFrame,
    conversations: DataFrame,
    as_of: datetime,
    days: int = 31,
    hours: int = BUSINESS_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Exact distinct contacts over the trailing window next to the sum of daily distinct counts."""
    d = local_date(as_of, hours)
    first = d - timedelta(days=days - 1)
    m = joined_messages(messages, conversations).withColumn("day", local_day(F.col("created_at"), hours))
    m = m.filter((F.col("message_type") == 1) & F.col("day").between(first, d) & F.col("sender_id").isNotNull())
    m = m.select(F.col("sender_id").alias("user_id"), "account_id", "day", "contact_id")
    exact = m.groupBy("user_id", "account_id").agg(F.count_distinct("contact_id").alias("distinct_contacts"))
    daily = (
        m.groupBy("user_id", "account_id", "day")
        .agg(F.count_distinct("contact_id").alias("n"))
        .groupBy("user_id", "account_id")
        .agg(F.sum("n").alias("sum_daily_contacts"))
    )
    out = membership_pairs(account_users).join(exact, ["user_id", "account_id"], "left").join(
        daily, ["user_id", "account_id"], "left"
    )
    return out.select(
        "user_id", "account_id",
        F.coalesce("distinct_contacts", F.lit(0)).cast("bigint").alias("distinct_contacts"),
        F.coalesce("sum_daily_contacts", F.lit(0)).cast("bigint").alias("sum_daily_contacts"),
    )


def dormant_agents(
    account_users: DataFrame,
    messages: DataFrame,
    conversations: DataFrame,
    as_of: datetime,
    days: int = 30,
    hours: int = BUSINESS_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Memberships with no outgoing message in the trailing business days, with their last one."""
    d = local_date(as_of, hours)
    first = d - timedelta(days=days - 1)
    pairs = account_users.filter(F.col("account_id").isNotNull() & F.col("user_id").isNotNull())
    roles = first_by_max(pairs, ["account_id", "user_id"], ["updated_at", "id"], ["role"])
    m = joined_messages(messages, conversations).filter((F.col("message_type") == 1) & F.col("sender_id").isNotNull())
    m = m.withColumn("day", local_day(F.col("created_at"), hours))
    per_agent = m.groupBy("account_id", F.col("sender_id").alias("user_id")).agg(
        F.max("created_at").alias("last_outgoing_at"),
        F.count_if(F.col("day").between(first, d)).alias("_in_window"),
    )
    out = roles.join(per_agent, ["account_id", "user_id"], "left")
    out = out.filter(F.coalesce(F.col("_in_window"), F.lit(0)) == 0)
    return out.select("account_id", "user_id", "role", "last_outgoing_at")


def media_share_daily(messages: DataFrame, attachments: DataFrame) -> DataFrame:
    """Share of messages with at least one attachment, per account and UTC day."""
    m = exists_flag(messages.select("id", "account_id", "created_at"), "id", attachments, "message_id", "has_media")
    out = m.groupBy("account_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("num_messages"), F.sum("has_media").cast("bigint").alias("num_with_media")
    )
    return out.withColumn("media_share", F.col("num_with_media") / F.col("num_messages"))


def orphan_rows_report(
    messages: DataFrame,
    conversations: DataFrame,
    contacts: DataFrame,
    inboxes: DataFrame,
    channels: DataFrame,
    attachments: DataFrame,
    account_users: DataFrame,
) -> DataFrame:
    """Seven referential checks, one row each with its failure count (always present)."""
    conv_ids = conversations.select(F.col("id").alias("conversation_id"))
    conv_acc = conversations.select(F.col("id").alias("conversation_id"), F.col("account_id").alias("_c_account"))

    def count_of(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures")

    checks = [
        count_of("messages_without_conversation", messages.join(conv_ids, "conversation_id", "left_anti")),
        count_of(
            "messages_in_other_account",
            messages.join(conv_acc, "conversation_id", "inner").filter(F.col("account_id") != F.col("_c_account")),
        ),
        count_of(
            "attachments_without_message",
            attachments.join(messages.select(F.col("id").alias("message_id")), "message_id", "left_anti"),
        ),
        count_of(
            "conversations_without_contact",
            conversations.join(contacts.select(F.col("id").alias("contact_id")), "contact_id", "left_anti"),
        ),
        count_of(
            "conversations_without_inbox",
            conversations.join(inboxes.select(F.col("id").alias("inbox_id")), "inbox_id", "left_anti"),
        ),
        count_of(
            "conversations_with_outside_assignee",
            conversations.filter(F.col("assignee_id").isNotNull()).join(
                account_users.select("account_id", F.col("user_id").alias("assignee_id")),
                ["account_id", "assignee_id"],
                "left_anti",
            ),
        ),
        count_of(
            "whatsapp_inboxes_without_channel",
            inboxes.filter(F.col("channel_type") == WHATSAPP_CHANNEL_TYPE).join(
                channels.select(F.col("id").alias("channel_id")), "channel_id", "left_anti"
            ),
        ),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def duplicate_versions_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct ids, ids with several distinct rows and whole-row copies of one change extract.

    Rows are grouped by every column once (NULLs equal), then by id, then totalled.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = per_row.groupBy("id").agg(F.count(F.lit(1)).alias("_distinct"), F.sum("_copies").alias("_rows"))
    totals = per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("num_rows"),
        F.count(F.lit(1)).alias("num_ids"),
        F.count_if(F.col("_distinct") >= 2).alias("num_versioned_ids"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_distinct"), F.lit(0))).alias("num_copies"),
    )
    return totals.select(
        F.lit(name).alias("table_name"),
        *[F.col(c).cast("bigint").alias(c) for c in ("num_rows", "num_ids", "num_versioned_ids", "num_copies")],
    )


def late_arrival_profile(name: str, df: DataFrame, lag_hours: int = 24) -> DataFrame:
    """Per load day of one change extract: rows, rows arriving over a day late, and the largest lag."""
    lag = seconds_between(F.col("updated_at"), F.col("etl_inserted")) / 3600
    late = F.col("etl_inserted") > shift_hours(F.col("updated_at"), lag_hours)
    return df.groupBy("partition_value").agg(
        F.count(F.lit(1)).alias("num_rows"), F.count_if(late).alias("num_late"), F.max(lag).alias("max_lag_hours")
    ).select(F.lit(name).alias("table_name"), "partition_value", "num_rows", "num_late", "max_lag_hours")


def top_accounts_by_outgoing_month(messages: DataFrame, top: int = 10) -> DataFrame:
    """The accounts sending the most outgoing messages per UTC month, ranked without gaps."""
    out = messages.filter(F.col("message_type") == 1).groupBy(
        month_id(F.to_date("created_at")).alias("month_id"), "account_id"
    ).agg(F.count(F.lit(1)).alias("num_outgoing"))
    w = Window.partitionBy("month_id").orderBy(F.col("num_outgoing").desc(), F.col("account_id").asc())
    ranked = out.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("month_id", "rank", "account_id", "num_outgoing")


def busiest_conversations(messages: DataFrame, conversations: DataFrame, top: int = 100) -> DataFrame:
    """The conversations with the most messages; a global top-k that keeps only ``top`` rows per task."""
    conv = conversations.select(F.col("id").alias("conversation_id"), "account_id", "inbox_id")
    counts = messages.groupBy("conversation_id").agg(F.count(F.lit(1)).alias("num_messages"))
    counts = counts.join(conv, "conversation_id", "inner")
    best = counts.orderBy(F.col("num_messages").desc(), F.col("conversation_id").asc()).limit(top)
    w = Window.orderBy(F.col("num_messages").desc(), F.col("conversation_id").asc())
    return best.withColumn("rank", F.row_number().over(w)).select(
        "rank", "conversation_id", "account_id", "inbox_id", "num_messages"
    )


def template_catalog_conflicts(channels: DataFrame) -> DataFrame:
    """Template ids listed more than once across all channels."""
    el = channel_template_elements(channels).filter(F.col("id").isNotNull())
    out = el.groupBy(F.col("id").alias("template_id")).agg(
        F.count(F.lit(1)).alias("num_listings"),
        F.count_distinct("channel_id").alias("num_channels"),
        F.count_distinct("name").alias("num_names"),
    )
    return out.filter(F.col("num_listings") >= 2)


def contacts_without_conversations(contacts: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per account, contacts that never had a conversation in any account."""
    flagged = exists_flag(contacts.select("id", "account_id"), "id", conversations, "contact_id", "has_conversation")
    return flagged.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("num_contacts"), F.count_if(F.col("has_conversation") == 0).alias("num_without_conversation")
    )


def campaign_message_outcomes(messages: DataFrame, conversations: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign: messages naming it by status, and distinct contacts reached."""
    cid = integer_text(F.from_json("additional_attributes", "campaign_id string").getField("campaign_id"))
    m = messages.select("id", "conversation_id", "status", cid.alias("campaign_id")).filter(F.col("campaign_id").isNotNull())
    conv = conversations.select(F.col("id").alias("conversation_id"), "contact_id")
    m = m.join(conv, "conversation_id", "left")
    s = F.col("status")
    per = m.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("num_messages"),
        F.count_if(s == 1).alias("num_delivered"),
        F.count_if(s == 2).alias("num_read"),
        F.count_if(s == 3).alias("num_failed"),
        F.count_distinct("contact_id").alias("num_contacts"),
    )
    camp = campaigns.select(F.col("id").alias("campaign_id"), "title").dropDuplicates(["campaign_id"])
    out = camp.join(per, "campaign_id", "left")
    counts = ["num_messages", "num_delivered", "num_read", "num_failed", "num_contacts"]
    return out.select("campaign_id", "title", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def inbox_hourly_load(messages: DataFrame, hours: int = BUSINESS_UTC_OFFSET_HOURS) -> DataFrame:
    """Incoming messages per inbox and business hour of day, with the number of days seen."""
    local = shift_hours(F.col("created_at"), hours)
    m = messages.filter(F.col("message_type") == 0).select("inbox_id", F.hour(local).alias("hour"), F.to_date(local).alias("d"))
    return m.groupBy("inbox_id", "hour").agg(F.count(F.lit(1)).alias("num_incoming"), F.count_distinct("d").alias("num_days"))


def message_status_transitions(messages: DataFrame) -> DataFrame:
    """Status changes between consecutive captured versions of each message, per UTC day."""
    rows = messages.select("id", "status", "updated_at", "etl_inserted").distinct()
    w = Window.partitionBy("id").orderBy(F.col("updated_at").asc_nulls_first(), F.col("etl_inserted").asc())
    rows = rows.withColumn("from_status", F.lag("status").over(w)).withColumn("_has_prev", F.lag(F.lit(1)).over(w))
    moves = rows.filter(F.col("_has_prev").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("status")))
    return moves.groupBy(F.to_date("updated_at").alias("day"), "from_status", F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("num_transitions")
    )


def first_response_time(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """How long contacts waited for the first agent reply, per account and UTC day of their first message."""
    joined = joined_messages(messages, conversations)
    first_in = joined.filter(F.col("message_type") == 0).groupBy("account_id", "conversation_id").agg(
        F.min(F.struct("created_at", "id")).getField("created_at").alias("first_in_at")
    )
    # A reply counts whoever the agent was, so a missing sender_id does not matter here.
    written = joined.filter((F.col("message_type") == 1) & (F.col("sender_type") == AGENT_SENDER_TYPE))
    replies = written.select("account_id", "conversation_id", F.col("created_at").alias("reply_at"))
    answered = (
        replies.join(first_in, ["account_id", "conversation_id"], "inner")
        .filter(F.col("reply_at") >= F.col("first_in_at"))
        .groupBy("account_id", "conversation_id")
        .agg(F.min("reply_at").alias("reply_at"))
    )
    conv = first_in.join(answered, ["account_id", "conversation_id"], "left")
    wait = seconds_between(F.col("first_in_at"), F.col("reply_at"))
    return conv.groupBy("account_id", F.to_date("first_in_at").alias("day")).agg(
        F.count(F.lit(1)).alias("num_conversations"),
        F.count(F.col("reply_at")).alias("num_answered"),
        F.avg(wait).alias("avg_wait_seconds"),
        F.max(wait).alias("max_wait_seconds"),
    )


def message_error_codes(messages: DataFrame, error_codes: DataFrame) -> DataFrame:
    """The provider error of every message that has one, with its code and type."""
    err = external_error("content_attributes")
    m = messages.select("id", "account_id", err.alias("external_error")).filter(F.col("external_error").isNotNull())
    m = m.withColumn("error_code", error_code(F.col("external_error")))
    types = F.broadcast(error_codes.select(F.col("code").alias("error_code"), "error_type"))
    return m.join(types, "error_code", "left").select("id", "account_id", "external_error", "error_code", "error_type")



SLA_MINUTES = (5, 15, 60)
SERVICE_WINDOW_HOURS = 24


def agent_first_reply_sla(messages: DataFrame, conversations: DataFrame, hours: int = BUSINESS_UTC_OFFSET_HOURS) -> DataFrame:
    """Per agent, account and business day of the contact's first message: first replies and how fast they came.

    A conversation counts for the agent who wrote its first reply (first outgoing
    agent message at or after the contact's first incoming message).
    """
    joined = joined_messages(messages, conversations)
    first_in = joined.filter(F.col("message_type") == 0).groupBy("account_id", "conversation_id").agg(
        F.min("created_at").alias("first_in_at")
    )
    replies = agent_messages(joined).join(first_in, ["account_id", "conversation_id"], "inner").filter(
        F.col("created_at") >= F.col("first_in_at")
    )
    first_reply = replies.groupBy("account_id", "conversation_id", "first_in_at").agg(
        F.min(F.struct("created_at", "id", "sender_id")).alias("_r")
    )
    wait = seconds_between(F.col("first_in_at"), F.col("_r.created_at"))
    rows = first_reply.select(
        F.col("_r.sender_id").alias("user_id"), "account_id", local_day(F.col("first_in_at"), hours).alias("day"),
        wait.alias("wait"),
    )
    return rows.groupBy("user_id", "account_id", "day").agg(
        F.count(F.lit(1)).alias("num_conversations"),
        *[F.count_if(F.col("wait") <= m * 60).alias(f"num_within_{m}m") for m in SLA_MINUTES],
        F.avg("wait").alias("avg_wait_seconds"),
    )


def service_window_usage(messages: DataFrame, conversations: DataFrame, window_hours: int = SERVICE_WINDOW_HOURS) -> DataFrame:
    """Outgoing messages per account and UTC day, split by whether the contact wrote within the last 24 hours.

    The contact's latest incoming message created strictly before each outgoing one
    comes from a two-phase as-of lookup per conversation (see
    :func:`quayside.operators.joins.last_event_before`), never a pairwise join.
    Outgoing template messages sent outside the window are counted separately, since
    they are the ones the provider bills as new conversations.
    """
    m = messages.select("id", "account_id", "conversation_id", "message_type", "created_at", "additional_attributes")
    conv = conversations.select(F.col("account_id").alias("_c_account"), F.col("id").alias("_c_id"))
    m = m.join(conv, (m["account_id"] == conv["_c_account"]) & (m["conversation_id"] == conv["_c_id"]), "inner")
    incoming = m.filter(F.col("message_type") == 0)
    outgoing = m.filter(F.col("message_type") == 1)
    out = last_event_before(outgoing, incoming, "conversation_id", "created_at", "_last_in")
    inside = F.col("_last_in").isNotNull() & (F.col("created_at") <= shift_hours(F.col("_last_in"), window_hours))
    template = F.get_json_object("additional_attributes", "$.template_params.name").isNotNull()
    return out.groupBy("account_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("num_outgoing"),
        F.count_if(inside).alias("num_inside_window"),
        F.count_if(~inside).alias("num_outside_window"),
        F.count_if(~inside & template).alias("num_outside_window_templates"),
    )


# ---- reference SQL (DuckDB dialect) of the reports, for tests ---------------------

_JOINED = (
    f"WITH m AS ({CURRENT_MESSAGES_SQL}), c AS ({CURRENT_CONVERSATIONS_SQL}), "
    "j AS (SELECT m.*, c.contact_id AS conv_contact_id FROM m JOIN c ON m.account_id = c.account_id "
    "AND m.conversation_id = c.id)"
)

ACCOUNT_DAILY_ACTIVITY_SERIES_SQL = f"""{_JOINED},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)),
accts AS (SELECT DISTINCT account_id FROM j),
agg AS (SELECT account_id, CAST(created_at AS DATE) AS day,
  count(*) FILTER (WHERE message_type = 0) AS num_incoming,
  count(*) FILTER (WHERE message_type = 1) AS num_outgoing,
  count(*) FILTER (WHERE message_type = 1 AND ({EXTERNAL_ERROR_SQL}) IS NOT NULL) AS num_failed_outgoing,
  count(DISTINCT sender_id) FILTER (WHERE message_type = 0) AS num_active_contacts,
  count(DISTINCT conversation_id) AS num_active_conversations
  FROM j GROUP BY ALL)
SELECT a.account_id, d.day,
  CAST(coalesce(num_incoming, 0) AS BIGINT) AS num_incoming, CAST(coalesce(num_outgoing, 0) AS BIGINT) AS num_outgoing,
  CAST(coalesce(num_failed_outgoing, 0) AS BIGINT) AS num_failed_outgoing,
  CAST(coalesce(num_active_contacts, 0) AS BIGINT) AS num_active_contacts,
  CAST(coalesce(num_active_conversations, 0) AS BIGINT) AS num_active_conversations
FROM accts a CROSS JOIN days d LEFT JOIN agg g ON g.account_id = a.account_id AND g.day = d.day"""

FAILED_MESSAGES_BY_ERROR_SQL = f"""WITH m AS ({CURRENT_MESSAGES_SQL}),
f AS (SELECT account_id, CAST(created_at AS DATE) AS day, {ERROR_CODE_SQL.format(err="err")} AS error_code
      FROM (SELECT *, {EXTERNAL_ERROR_SQL} AS err FROM m) WHERE message_type = 1 AND err IS NOT NULL)
SELECT f.account_id, f.day, f.error_code, e.error_type, count(*) AS num_failed
FROM f LEFT JOIN error_codes e ON e.code = f.error_code GROUP BY ALL"""

CONVERSATION_STATUS_SUMMARY_SQL = f"""WITH c AS ({CURRENT_CONVERSATIONS_SQL})
SELECT account_id, inbox_id, status, count(*) AS num_conversations,
  count(*) FILTER (WHERE assignee_id IS NULL) AS num_unassigned, count(DISTINCT contact_id) AS num_contacts
FROM c GROUP BY ALL"""

MEDIA_SHARE_DAILY_SQL = f"""WITH m AS ({CURRENT_MESSAGES_SQL}),
f AS (SELECT m.account_id, CAST(m.created_at AS DATE) AS day,
        m.id IN (SELECT message_id FROM attachments WHERE message_id IS NOT NULL) AS has_media FROM m)
SELECT account_id, day, count(*) AS num_messages, CAST(count(*) FILTER (WHERE has_media) AS BIGINT) AS num_with_media,
  count(*) FILTER (WHERE has_media) / count(*) AS media_share FROM f GROUP BY ALL"""

INBOX_HOURLY_LOAD_SQL = f"""WITH m AS ({CURRENT_MESSAGES_SQL})
SELECT inbox_id, CAST(hour(created_at + INTERVAL 7 HOUR) AS INTEGER) AS hour, count(*) AS num_incoming,
  count(DISTINCT CAST(created_at + INTERVAL 7 HOUR AS DATE)) AS num_days
FROM m WHERE message_type = 0 GROUP BY ALL"""

MESSAGE_ERROR_CODES_SQL = f"""WITH m AS ({CURRENT_MESSAGES_SQL}),
f AS (SELECT id, account_id, {EXTERNAL_ERROR_SQL} AS external_error FROM m)
SELECT f.id, f.account_id, f.external_error, {ERROR_CODE_SQL.format(err="f.external_error")} AS error_code, e.error_type
FROM f LEFT JOIN error_codes e ON e.code = {ERROR_CODE_SQL.format(err="f.external_error")}
WHERE f.external_error IS NOT NULL"""

TOP_ACCOUNTS_BY_OUTGOING_MONTH_SQL = f"""WITH m AS ({CURRENT_MESSAGES_SQL}),
g AS (SELECT CAST(strftime(created_at, '%Y%m') AS INTEGER) AS month_id, account_id, count(*) AS num_outgoing
      FROM m WHERE message_type = 1 GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month_id ORDER BY num_outgoing DESC, account_id) AS INTEGER) AS rank FROM g)
SELECT month_id, rank, account_id, num_outgoing FROM r WHERE rank <= 10"""

BUSIEST_CONVERSATIONS_SQL = f"""WITH m AS ({CURRENT_MESSAGES_SQL}), c AS ({CURRENT_CONVERSATIONS_SQL}),
g AS (SELECT m.conversation_id, c.account_id, c.inbox_id, count(*) AS num_messages
      FROM m JOIN c ON m.conversation_id = c.id GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY num_messages DESC, conversation_id) AS INTEGER) AS rank FROM g)
SELECT rank, conversation_id, account_id, inbox_id, num_messages FROM r WHERE rank <= 100"""

CONTACTS_WITHOUT_CONVERSATIONS_SQL = f"""WITH p AS ({CURRENT_CONTACTS_SQL}), c AS ({CURRENT_CONVERSATIONS_SQL})
SELECT account_id, count(*) AS num_contacts,
  count(*) FILTER (WHERE id NOT IN (SELECT contact_id FROM c WHERE contact_id IS NOT NULL)) AS num_without_conversation
FROM p GROUP BY ALL"""

AGENT_WEEKLY_ACTIVITY_SQL = f"""{_JOINED},
a AS (SELECT *, CAST(created_at + INTERVAL 7 HOUR AS DATE) AS day FROM j
      WHERE message_type = 1 AND sender_type = 'User' AND sender_id IS NOT NULL)
SELECT sender_id AS user_id, account_id, CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS num_messages,
  count(DISTINCT conv_contact_id) AS num_contacts, CAST(count(DISTINCT day) AS INTEGER) AS active_days
FROM a GROUP BY ALL"""

MONTHLY_ACTIVE_AGENTS_SQL = f"""{_JOINED},
a AS (SELECT account_id, CAST(strftime(created_at + INTERVAL 7 HOUR, '%Y%m') AS INTEGER) AS month_id, sender_id FROM j
      WHERE message_type = 1 AND sender_type = 'User' AND sender_id IS NOT NULL),
g AS (SELECT account_id, month_id, count(DISTINCT sender_id) AS num_active_agents FROM a GROUP BY ALL),
mem AS (SELECT account_id, count(DISTINCT user_id) AS num_members FROM account_users GROUP BY ALL)
SELECT g.account_id, g.month_id, g.num_active_agents, CAST(coalesce(mem.num_members, 0) AS BIGINT) AS num_members,
  CASE WHEN coalesce(mem.num_members, 0) > 0 THEN g.num_active_agents / mem.num_members END AS active_share
FROM g LEFT JOIN mem ON mem.account_id = g.account_id"""

AGENT_CONTACT_REACH_31D_SQL = f"""{_JOINED},
a AS (SELECT sender_id AS user_id, account_id, CAST(created_at + INTERVAL 7 HOUR AS DATE) AS day, conv_contact_id FROM j
      WHERE message_type = 1 AND sender_id IS NOT NULL
        AND CAST(created_at + INTERVAL 7 HOUR AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'),
ex AS (SELECT user_id, account_id, count(DISTINCT conv_contact_id) AS distinct_contacts FROM a GROUP BY ALL),
dd AS (SELECT user_id, account_id, sum(n) AS sum_daily_contacts FROM
       (SELECT user_id, account_id, day, count(DISTINCT conv_contact_id) AS n FROM a GROUP BY ALL) GROUP BY ALL),
p AS (SELECT DISTINCT user_id, account_id FROM account_users WHERE user_id IS NOT NULL AND account_id IS NOT NULL)
SELECT p.user_id, p.account_id, CAST(coalesce(distinct_contacts, 0) AS BIGINT) AS distinct_contacts,
  CAST(coalesce(sum_daily_contacts, 0) AS BIGINT) AS sum_daily_contacts
FROM p LEFT JOIN ex USING (user_id, account_id) LEFT JOIN dd USING (user_id, account_id)"""

DORMANT_AGENTS_SQL = f"""{_JOINED},
o AS (SELECT account_id, sender_id AS user_id, created_at, CAST(created_at + INTERVAL 7 HOUR AS DATE) AS day FROM j
      WHERE message_type = 1 AND sender_id IS NOT NULL),
p AS (SELECT account_id, user_id, role FROM (SELECT *, row_number() OVER (PARTITION BY account_id, user_id
      ORDER BY updated_at DESC NULLS LAST, id DESC) AS rn FROM account_users
      WHERE account_id IS NOT NULL AND user_id IS NOT NULL) WHERE rn = 1)
SELECT p.account_id, p.user_id, p.role, (SELECT max(created_at) FROM o WHERE o.account_id = p.account_id
  AND o.user_id = p.user_id) AS last_outgoing_at
FROM p WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.account_id = p.account_id AND o.user_id = p.user_id
  AND o.day BETWEEN DATE '2024-03-02' AND DATE '2024-03-31')"""

MESSAGE_STATUS_TRANSITIONS_SQL = """WITH r AS (SELECT DISTINCT id, status, updated_at, etl_inserted FROM messages),
s AS (SELECT *, lag(status) OVER w AS from_status, row_number() OVER w AS rn FROM r
      WINDOW w AS (PARTITION BY id ORDER BY updated_at ASC NULLS FIRST, etl_inserted ASC))
SELECT CAST(updated_at AS DATE) AS day, from_status, status AS to_status, count(*) AS num_transitions
FROM s WHERE rn > 1 AND from_status IS DISTINCT FROM status GROUP BY ALL"""

DUPLICATE_VERSIONS_REPORT_SQL = """SELECT 'contacts' AS table_name, (SELECT count(*) FROM contacts) AS num_rows,
  (SELECT count(DISTINCT id) FROM contacts) AS num_ids,
  (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM contacts) GROUP BY id HAVING count(*) >= 2)) AS num_versioned_ids,
  (SELECT count(*) FROM contacts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contacts)) AS num_copies
UNION ALL SELECT 'support_conversations', (SELECT count(*) FROM support_conversations),
  (SELECT count(DISTINCT id) FROM support_conversations),
  (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM support_conversations) GROUP BY id HAVING count(*) >= 2)),
  (SELECT count(*) FROM support_conversations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM support_conversations))
UNION ALL SELECT 'messages', (SELECT count(*) FROM messages), (SELECT count(DISTINCT id) FROM messages),
  (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM messages) GROUP BY id HAVING count(*) >= 2)),
  (SELECT count(*) FROM messages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM messages))"""

_LATE = """SELECT '{t}' AS table_name, partition_value, count(*) AS num_rows,
  count(*) FILTER (WHERE etl_inserted > updated_at + INTERVAL 24 HOUR) AS num_late,
  max(epoch_us(etl_inserted) - epoch_us(updated_at)) / 3600e6 AS max_lag_hours FROM {t} GROUP BY ALL"""
LATE_ARRIVAL_REPORT_SQL = " UNION ALL ".join(_LATE.format(t=t) for t in ("contacts", "support_conversations", "messages"))

FIRST_RESPONSE_TIME_SQL = f"""{_JOINED},
fi AS (SELECT account_id, conversation_id, min(created_at) AS first_in_at FROM j WHERE message_type = 0 GROUP BY ALL),
rp AS (SELECT fi.account_id, fi.conversation_id, min(j.created_at) AS reply_at FROM fi JOIN j
       ON j.account_id = fi.account_id AND j.conversation_id = fi.conversation_id
       WHERE j.message_type = 1 AND j.sender_type = 'User' AND j.created_at >= fi.first_in_at
       GROUP BY ALL),
w AS (SELECT fi.*, rp.reply_at, (epoch_us(rp.reply_at) - epoch_us(fi.first_in_at)) / 1e6 AS wait FROM fi
      LEFT JOIN rp USING (account_id, conversation_id))
SELECT account_id, CAST(first_in_at AS DATE) AS day, count(*) AS num_conversations, count(reply_at) AS num_answered,
  avg(wait) AS avg_wait_seconds, max(wait) AS max_wait_seconds FROM w GROUP BY ALL"""

TEMPLATE_CATALOG_CONFLICTS_SQL = """WITH e AS (SELECT id AS channel_id, unnest(from_json(message_templates,
  '[{"id":"VARCHAR","name":"VARCHAR"}]'), recursive := true) FROM channel_whatsapp
  WHERE json_valid(message_templates) AND json_type(message_templates::JSON) = 'ARRAY')
SELECT id AS template_id, count(*) AS num_listings, count(DISTINCT channel_id) AS num_channels,
  count(DISTINCT name) AS num_names FROM e WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""

CAMPAIGN_MESSAGE_OUTCOMES_SQL = f"""WITH m AS ({CURRENT_MESSAGES_SQL}), c AS ({CURRENT_CONVERSATIONS_SQL}),
cm AS (SELECT m.*, TRY_CAST(additional_attributes::JSON ->> '$.campaign_id' AS BIGINT) AS campaign_id, c.contact_id
       FROM m LEFT JOIN c ON m.conversation_id = c.id WHERE json_valid(additional_attributes)),
g AS (SELECT campaign_id, count(*) AS num_messages, count(*) FILTER (WHERE status = 1) AS num_delivered,
      count(*) FILTER (WHERE status = 2) AS num_read, count(*) FILTER (WHERE status = 3) AS num_failed,
      count(DISTINCT contact_id) AS num_contacts FROM cm WHERE campaign_id IS NOT NULL GROUP BY ALL)
SELECT k.id AS campaign_id, k.title, coalesce(num_messages, 0) AS num_messages, coalesce(num_delivered, 0) AS num_delivered,
  coalesce(num_read, 0) AS num_read, coalesce(num_failed, 0) AS num_failed, coalesce(num_contacts, 0) AS num_contacts
FROM campaigns k LEFT JOIN g ON g.campaign_id = k.id"""


def _template_reports_sql() -> tuple[str, str]:
    from quayside.plans.marts import priced_rows_sql
    from quayside.plans.messages import ALL_MESSAGE_ROWS_SQL
    from quayside.plans.templates import INFERRED_TEMPLATES_SQL

    funnel = f"""WITH f AS ({ALL_MESSAGE_ROWS_SQL}), t AS ({INFERRED_TEMPLATES_SQL}),
g AS (SELECT ws_template_id, count(*) AS num_messages, count(*) FILTER (WHERE status = 0) AS num_sent,
      count(*) FILTER (WHERE status = 1) AS num_delivered, count(*) FILTER (WHERE status = 2) AS num_read,
      count(*) FILTER (WHERE status = 3) AS num_failed, count(ws_error_code) AS num_with_error
      FROM f WHERE ws_template_id IS NOT NULL GROUP BY ALL)
SELECT g.ws_template_id, t.category, num_messages, num_sent, num_delivered, num_read, num_failed, num_with_error,
  num_read / num_messages AS read_share FROM g LEFT JOIN t ON t.id = g.ws_template_id"""
    cost = f"""WITH x AS ({priced_rows_sql()})
SELECT market, CAST(strftime(created_at, '%Y%m') AS INTEGER) AS month_id, count(*) AS num_messages,
  count(*) FILTER (WHERE status IN (1, 2)) AS num_billable,
  CAST(round(coalesce(sum(CAST(price AS DECIMAL(20, 10))) FILTER (WHERE status IN (1, 2)), 0), 5) AS DOUBLE) AS total_cost
FROM x GROUP BY ALL"""
    return funnel, cost


TEMPLATE_DELIVERY_FUNNEL_SQL, TEMPLATE_COST_BY_MARKET_MONTH_SQL = _template_reports_sql()


ORPHAN_ROWS_REPORT_SQL = f"""WITH m AS ({CURRENT_MESSAGES_SQL}), c AS ({CURRENT_CONVERSATIONS_SQL}),
p AS ({CURRENT_CONTACTS_SQL})
SELECT 'messages_without_conversation' AS check_name,
  (SELECT count(*) FROM m WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.id = m.conversation_id)) AS failures
UNION ALL SELECT 'messages_in_other_account',
  (SELECT count(*) FROM m JOIN c ON c.id = m.conversation_id WHERE c.account_id <> m.account_id)
UNION ALL SELECT 'attachments_without_message',
  (SELECT count(*) FROM attachments a WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.id = a.message_id))
UNION ALL SELECT 'conversations_without_contact',
  (SELECT count(*) FROM c WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.id = c.contact_id))
UNION ALL SELECT 'conversations_without_inbox',
  (SELECT count(*) FROM c WHERE NOT EXISTS (SELECT 1 FROM inboxes i WHERE i.id = c.inbox_id))
UNION ALL SELECT 'conversations_with_outside_assignee',
  (SELECT count(*) FROM c WHERE c.assignee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM account_users u
     WHERE u.account_id = c.account_id AND u.user_id = c.assignee_id))
UNION ALL SELECT 'whatsapp_inboxes_without_channel',
  (SELECT count(*) FROM inboxes i WHERE i.channel_type = 'Channel::Whatsapp'
     AND NOT EXISTS (SELECT 1 FROM channel_whatsapp w WHERE w.id = i.channel_id))"""


AGENT_FIRST_REPLY_SLA_SQL = f"""{_JOINED},
fi AS (SELECT account_id, conversation_id, min(created_at) AS first_in_at FROM j WHERE message_type = 0 GROUP BY ALL),
r AS (SELECT fi.account_id, fi.conversation_id, fi.first_in_at, j.created_at, j.id, j.sender_id,
        row_number() OVER (PARTITION BY fi.account_id, fi.conversation_id ORDER BY j.created_at, j.id) AS _r
      FROM fi JOIN j ON j.account_id = fi.account_id AND j.conversation_id = fi.conversation_id
      WHERE j.message_type = 1 AND j.sender_type = 'User' AND j.sender_id IS NOT NULL AND j.created_at >= fi.first_in_at),
w AS (SELECT sender_id AS user_id, account_id, CAST(first_in_at + INTERVAL 7 HOUR AS DATE) AS day,
        (epoch_us(created_at) - epoch_us(first_in_at)) / 1e6 AS wait FROM r WHERE _r = 1)
SELECT user_id, account_id, day, count(*) AS num_conversations, count(*) FILTER (WHERE wait <= 300) AS num_within_5m,
  count(*) FILTER (WHERE wait <= 900) AS num_within_15m, count(*) FILTER (WHERE wait <= 3600) AS num_within_60m,
  avg(wait) AS avg_wait_seconds FROM w GROUP BY ALL"""

SERVICE_WINDOW_USAGE_SQL = f"""WITH m AS ({CURRENT_MESSAGES_SQL}), c AS ({CURRENT_CONVERSATIONS_SQL}),
j AS (SELECT m.* FROM m JOIN c ON m.account_id = c.account_id AND m.conversation_id = c.id WHERE m.message_type IN (0, 1)),
o AS (SELECT o.*, (SELECT max(i.created_at) FROM j i WHERE i.conversation_id = o.conversation_id AND i.message_type = 0
        AND i.created_at < o.created_at) AS last_in,
        CASE WHEN json_valid(o.additional_attributes) THEN o.additional_attributes::JSON ->> '$.template_params.name' END AS tname
      FROM j o WHERE o.message_type = 1)
SELECT account_id, CAST(created_at AS DATE) AS day, count(*) AS num_outgoing,
  count(*) FILTER (WHERE last_in IS NOT NULL AND created_at <= last_in + INTERVAL 24 HOUR) AS num_inside_window,
  count(*) FILTER (WHERE NOT (last_in IS NOT NULL AND created_at <= last_in + INTERVAL 24 HOUR)) AS num_outside_window,
  count(*) FILTER (WHERE NOT (last_in IS NOT NULL AND created_at <= last_in + INTERVAL 24 HOUR) AND tname IS NOT NULL)
    AS num_outside_window_templates
FROM o GROUP BY ALL"""
