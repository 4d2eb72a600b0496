"""Campaign facts: one row per campaign message, and a per-campaign delivery summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import schemas
from quayside.operators.joins import first_event_after
from quayside.plans.messages import known_error_code, resolve_template, with_template_fields

COMPLETED_STATUS = 1
INCOMING = 0


def campaign_transactions(
    messages: DataFrame,
    conversations: DataFrame,
    campaigns: DataFrame,
    templates: DataFrame,
    error_codes: DataFrame,
) -> DataFrame:
    """Every message of a known campaign, with status, known error code, template and the nearest contact reply.

    The nearest reply is the first incoming message of the same conversation created
    later than the campaign message, found with a two-phase as-of lookup (see
    :func:`quayside.operators.joins.first_event_after`), never a pairwise join.
    """
    conv = conversations.select(F.col("id").alias("_conv_id"), "contact_id")
    m = messages.join(conv, messages["conversation_id"] == conv["_conv_id"], "inner").drop("_conv_id")
    m = with_template_fields(m)
    camp = campaigns.select(F.col("id").alias("campaign_id"), "campaign_status", "scheduled_at").dropDuplicates(["campaign_id"])
    sent = m.join(camp, "campaign_id")
    sent = resolve_template(sent, templates)
    sent = known_error_code(sent, error_codes)
    sent = sent.select(
        F.col("id").alias("message_id"), "conversation_id", "inbox_id", "account_id", "contact_id", "campaign_id", "status",
        "ws_error_code", "ws_template_id", "created_at", "campaign_status", "scheduled_at",
        F.lit((1 << 63) - 1).alias("id"),  # behind all replies of the same time, so that only later ones count
    )
    replies = m.filter(F.col("message_type") == INCOMING).join(
        sent.select("conversation_id").distinct(), "conversation_id", "left_semi"
    ).select("conversation_id", "created_at", "id")
    both = first_event_after(sent, replies, "conversation_id", "created_at", "id", "_reply_at", "_reply_id")
    out = both.select(
        "campaign_id", "inbox_id", "account_id", "contact_id", "message_id",
        F.col("status").alias("message_status"), F.col("ws_error_code").alias("message_error_code"),
        F.col("ws_template_id").isNotNull().cast("int").alias("is_ws_template"), "ws_template_id",
        F.col("_reply_id").alias("nearest_replied_id"), F.col("_reply_at").alias("nearest_replied_created_at"),
        "campaign_status", (F.col("campaign_status") == COMPLETED_STATUS).cast("int").alias("is_done"), "scheduled_at",
    )
    return schemas.conform(out, schemas.FCT_CAMPAIGN_TRANSACTION)


def campaign_summary(transactions: DataFrame) -> DataFrame:
    """Per campaign and inbox: contacts targeted, by delivery outcome and replied, with error codes."""
    s = F.col("message_status")
    contact = F.col("contact_id")
    out = transactions.groupBy("campaign_id", "inbox_id", "account_id").agg(
        F.count_distinct(contact).alias("num_contacts"),
        F.count_distinct(F.when(s == 0, contact)).alias("num_contacts_sent"),
        F.count_distinct(F.when(s == 1, contact)).alias("num_contacts_delivered"),
        F.count_distinct(F.when(s == 2, contact)).alias("num_contacts_seen"),
        F.count_distinct(F.when(s == 3, contact)).alias("num_contacts_failed"),
        F.count_distinct(F.when(F.col("nearest_replied_id").isNotNull(), contact)).alias("num_contacts_replied"),
        F.array_sort(F.collect_set("message_error_code")).alias("error_codes"),
        F.max("is_done").alias("is_done"),
        F.max("scheduled_at").alias("scheduled_at"),
    )
    return schemas.conform(out, schemas.FCT_CAMPAIGN_AGG)
