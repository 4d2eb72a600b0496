"""What is known of a contact over its whole life."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.json import integer_text, parse_additional_attributes
from quayside.operators.versions import CURRENT_CONTACTS_SQL, CURRENT_CONVERSATIONS_SQL, CURRENT_MESSAGES_SQL

INCOMING = 0
REACHED = (1, 2)  # delivered, read


def contact_lifetime_summary(contacts: DataFrame, conversations: DataFrame, messages: DataFrame) -> DataFrame:
    """Per contact: first and last message, conversations, templates received, and any reply to a campaign.

    A contact replied to a campaign if some conversation's latest incoming message is later
    than its earliest campaign message. Both are plain aggregates, so each conversation is
    reduced to one row before it meets its contact, however long it is.
    """
    attributes = parse_additional_attributes()
    rows = messages.select(
        "conversation_id", "created_at", "message_type", "status",
        integer_text(attributes["campaign_id"]).isNotNull().alias("_campaign"),
        attributes["template_params"]["name"].isNotNull().alias("_template"),
    )
    talks = rows.groupBy("conversation_id").agg(
        F.min("created_at").alias("_first"),
        F.max("created_at").alias("_last"),
        F.count_if(F.col("_template") & F.col("status").isin(*REACHED)).alias("_templates"),
        F.max(F.when(F.col("message_type") == INCOMING, F.col("created_at"))).alias("_reply"),
        F.min(F.when(F.col("_campaign"), F.col("created_at"))).alias("_campaign"),
    )
    owned = conversations.select(F.col("id").alias("conversation_id"), "contact_id").join(talks, "conversation_id", "left")
    lives = owned.filter("contact_id IS NOT NULL").groupBy("contact_id").agg(
        F.min("_first").alias("first_message_at"),
        F.max("_last").alias("last_message_at"),
        F.count("*").alias("num_conversations"),
        F.sum("_templates").alias("num_templates_received"),
        F.max(F.when(F.col("_reply") > F.col("_campaign"), 1).otherwise(0)).alias("has_replied_to_campaign"),
    )
    counts = ["num_conversations", "num_templates_received", "has_replied_to_campaign"]
    found = contacts.select(F.col("id").alias("contact_id"), "account_id").join(lives, "contact_id", "left")
    return found.na.fill(0, counts).select("contact_id", "account_id", "first_message_at", "last_message_at", *counts)


# Reference SQL (DuckDB dialect), for tests; replies are found by comparing messages one by one.
CONTACT_LIFETIME_SQL = f"""WITH m AS (SELECT *, CASE WHEN json_valid(additional_attributes) THEN additional_attributes::JSON END AS aa FROM ({CURRENT_MESSAGES_SQL})),
c AS ({CURRENT_CONVERSATIONS_SQL}), x AS (SELECT c.contact_id, m.*, m.aa ->> '$.template_params.name' AS template,
  TRY_CAST(trim(m.aa ->> '$.campaign_id') AS BIGINT) AS campaign FROM m JOIN c ON m.conversation_id = c.id),
r AS (SELECT DISTINCT a.contact_id FROM x a JOIN x b ON a.conversation_id = b.conversation_id AND b.campaign IS NOT NULL
  AND a.created_at > b.created_at WHERE a.message_type = 0)
SELECT k.id AS contact_id, k.account_id, (SELECT min(created_at) FROM x WHERE x.contact_id = k.id) AS first_message_at,
  (SELECT max(created_at) FROM x WHERE x.contact_id = k.id) AS last_message_at,
  (SELECT count(*) FROM c WHERE c.contact_id = k.id) AS num_conversations,
  (SELECT count(*) FROM x WHERE x.contact_id = k.id AND template IS NOT NULL AND status IN (1, 2)) AS num_templates_received,
  CASE WHEN k.id IN (SELECT contact_id FROM r) THEN 1 ELSE 0 END AS has_replied_to_campaign
FROM ({CURRENT_CONTACTS_SQL}) k"""
