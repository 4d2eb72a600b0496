"""Daily account measures.

Each measure family is aggregated per account on its own table before the
accounts are joined, so the join sees one row per account per family. Distinct
counts run only over the day's rows, which keeps Spark's distinct-aggregate
expansion small, while per-account existence is a cheap count over all rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions.json import external_error


def joined_messages(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Messages inner-joined to conversations on account and conversation id, with the contact."""
    conv = conversations.select(
        F.col("account_id").alias("_c_account"), F.col("id").alias("_c_id"), F.col("contact_id")
    )
    m = messages.select(
        "id", "account_id", "conversation_id", "sender_type", "sender_id", "message_type", "status",
        "content_attributes", "created_at",
    )
    return m.join(
        conv, (m["account_id"] == conv["_c_account"]) & (m["conversation_id"] == conv["_c_id"]), "inner"
    ).drop("_c_account", "_c_id")


def message_day_measures(joined: DataFrame, day_col: Column) -> DataFrame:
    """Per account and day: the five message measures of the account report.

    ``joined`` comes from :func:`joined_messages`; ``day_col`` buckets messages.
    """
    failed = (F.col("message_type") == 1) & external_error("content_attributes").isNotNull()
    return joined.withColumn("day", day_col).groupBy("account_id", "day").agg(
        F.count_if(F.col("message_type") == 0).alias("num_incoming"),
        F.count_if(F.col("message_type") == 1).alias("num_outgoing"),
        F.count_if(failed).alias("num_failed_outgoing"),
        F.count_distinct(F.when(F.col("message_type") == 0, F.col("sender_id"))).alias("num_active_contacts"),
        F.count_distinct(F.when(F.col("message_type") == 1, F.col("contact_id"))).alias("num_cared_contacts"),
        F.count_distinct("conversation_id").alias("num_active_conversations"),
    )


def fct_account_agg(
    account_users: DataFrame,
    contacts: DataFrame,
    inboxes: DataFrame,
    messages: DataFrame,
    conversations: DataFrame,
    day: date,
) -> DataFrame:
    """Twelve measures per account for UTC day ``day``.

    Contacts, conversations and messages are current versions. An account appears
    only with account_users, contacts, inboxes, joined messages on any day and
    conversations; measures it lacks on ``day`` are zero.
    """
    d = F.lit(day)
    users = account_users.groupBy("account_id").agg(
        F.count_distinct("user_id").alias("num_users"),
        F.count_distinct(F.when(F.to_date("active_at") == d, F.col("user_id"))).alias("num_active_users"),
    )
    people = contacts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("num_contacts"),
        F.count_if(F.to_date("created_at") == d).alias("num_new_contacts"),
    )
    boxes = inboxes.groupBy("account_id").agg(F.count(F.lit(1)).alias("num_inboxes"))
    convs = conversations.groupBy("account_id").agg(F.count(F.lit(1)).alias("num_conversations"))
    joined = joined_messages(messages, conversations)
    failed = (F.col("message_type") == 1) & external_error("content_attributes").isNotNull()
    on_day = F.to_date("created_at") == d
    counts = joined.groupBy("account_id").agg(
        F.count_if(on_day & (F.col("message_type") == 0)).alias("num_incoming_messages"),
        F.count_if(on_day & (F.col("message_type") == 1)).alias("num_outcoming_messages"),
        F.count_if(on_day & failed).alias("num_failed_outcoming_messages"),
    )
    distincts = joined.filter(on_day).groupBy("account_id").agg(
        F.count_distinct(F.when(F.col("message_type") == 0, F.col("sender_id"))).alias("num_active_contacts"),
        F.count_distinct(F.when(F.col("message_type") == 1, F.col("contact_id"))).alias("num_cared_contacts"),
        F.count_distinct("conversation_id").alias("num_active_conversations"),
    )
    msgs = counts.join(distincts, "account_id", "left")
    out = users.join(people, "account_id").join(boxes, "account_id").join(msgs, "account_id").join(convs, "account_id")
    out = out.fillna(0, ["num_active_contacts", "num_cared_contacts", "num_active_conversations"])
    return schemas.conform(out.withColumn("partition_date", d), schemas.FCT_ACCOUNT_AGG)


def fct_account_agg_days(
    account_users: DataFrame,
    contacts: DataFrame,
    inboxes: DataFrame,
    messages: DataFrame,
    conversations: DataFrame,
    first: date,
    last: date,
) -> DataFrame:
    """The account measures of every UTC day from ``first`` to ``last`` in one pass.

    Day-independent measures are computed once; day measures are grouped by (account,
    day) instead of re-running the one-day plan per day. Each day's rows equal
    :func:`fct_account_agg` for that day.
    """
    day = F.col("day")
    users = account_users.groupBy("account_id").agg(F.count_distinct("user_id").alias("num_users"))
    active_users = (
        account_users.withColumn("day", F.to_date("active_at"))
        .filter(day.between(first, last))
        .groupBy("account_id", "day")
        .agg(F.count_distinct("user_id").alias("num_active_users"))
    )
    people = contacts.groupBy("account_id").agg(F.count(F.lit(1)).alias("num_contacts"))
    new_people = (
        contacts.withColumn("day", F.to_date("created_at"))
        .filter(day.between(first, last))
        .groupBy("account_id", "day")
        .agg(F.count(F.lit(1)).alias("num_new_contacts"))
    )
    boxes = inboxes.groupBy("account_id").agg(F.count(F.lit(1)).alias("num_inboxes"))
    convs = conversations.groupBy("account_id").agg(F.count(F.lit(1)).alias("num_conversations"))
    joined = joined_messages(messages, conversations)
    with_messages = joined.groupBy("account_id").agg(F.count(F.lit(1)).alias("_any"))
    per_day = message_day_measures(joined.filter(F.to_date("created_at").between(first, last)), F.to_date("created_at"))
    accounts = users.join(people, "account_id").join(boxes, "account_id").join(with_messages, "account_id").join(
        convs, "account_id"
    )
    spine = accounts.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    out = spine.join(active_users, ["account_id", "day"], "left").join(new_people, ["account_id", "day"], "left")
    out = out.join(per_day, ["account_id", "day"], "left")
    out = out.select(
        "account_id",
        "num_users",
        "num_contacts",
        "num_inboxes",
        "num_conversations",
        F.col("day").alias("partition_date"),
        F.coalesce("num_active_users", F.lit(0)).alias("num_active_users"),
        F.coalesce("num_new_contacts", F.lit(0)).alias("num_new_contacts"),
        F.coalesce("num_incoming", F.lit(0)).alias("num_incoming_messages"),
        F.coalesce("num_outgoing", F.lit(0)).alias("num_outcoming_messages"),
        F.coalesce("num_failed_outgoing", F.lit(0)).alias("num_failed_outcoming_messages"),
        F.coalesce("num_active_contacts", F.lit(0)).alias("num_active_contacts"),
        F.coalesce("num_cared_contacts", F.lit(0)).alias("num_cared_contacts"),
        F.coalesce("num_active_conversations", F.lit(0)).alias("num_active_conversations"),
    )
    return schemas.conform(out, schemas.FCT_ACCOUNT_AGG)


# ---- reference SQL (DuckDB dialect) of the account measures, for tests -----------
def account_measures_sql(first: str, last: str) -> str:
    """Reference SQL of the measures for UTC days ``first``..``last`` (ISO dates)."""
    from quayside.functions.json import EXTERNAL_ERROR_SQL
    from quayside.operators.versions import CURRENT_CONTACTS_SQL, CURRENT_CONVERSATIONS_SQL, CURRENT_MESSAGES_SQL

    return f"""WITH m AS ({CURRENT_MESSAGES_SQL}), c AS ({CURRENT_CONVERSATIONS_SQL}), p AS ({CURRENT_CONTACTS_SQL}),
j AS (SELECT m.*, CAST(m.created_at AS DATE) AS day, c.contact_id AS conv_contact_id FROM m JOIN c
      ON m.account_id = c.account_id AND m.conversation_id = c.id),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '{first}', DATE '{last}' + 1, INTERVAL 1 DAY) t(d)),
u AS (SELECT account_id, count(DISTINCT user_id) AS num_users FROM account_users GROUP BY ALL),
ua AS (SELECT account_id, CAST(active_at AS DATE) AS day, count(DISTINCT user_id) AS n FROM account_users GROUP BY ALL),
ct AS (SELECT account_id, count(*) AS num_contacts FROM p GROUP BY ALL),
cn AS (SELECT account_id, CAST(created_at AS DATE) AS day, count(*) AS n FROM p GROUP BY ALL),
ib AS (SELECT account_id, count(*) AS num_inboxes FROM inboxes GROUP BY ALL),
cv AS (SELECT account_id, count(*) AS num_conversations FROM c GROUP BY ALL),
anyj AS (SELECT DISTINCT account_id FROM j),
md AS (SELECT account_id, day, count(*) FILTER (WHERE message_type = 0) AS inc, count(*) FILTER (WHERE message_type = 1) AS outg,
       count(*) FILTER (WHERE message_type = 1 AND ({EXTERNAL_ERROR_SQL}) IS NOT NULL) AS failed,
       count(DISTINCT sender_id) FILTER (WHERE message_type = 0) AS act,
       count(DISTINCT conv_contact_id) FILTER (WHERE message_type = 1) AS cared,
       count(DISTINCT conversation_id) AS convs FROM j GROUP BY ALL),
a AS (SELECT account_id FROM u JOIN ct USING (account_id) JOIN ib USING (account_id) JOIN anyj USING (account_id)
      JOIN cv USING (account_id))
SELECT a.account_id, CAST(coalesce(ua.n, 0) AS INTEGER) AS num_active_users, CAST(u.num_users AS INTEGER) AS num_users,
  CAST(coalesce(md.inc, 0) AS INTEGER) AS num_incoming_messages,
  CAST(coalesce(md.failed, 0) AS INTEGER) AS num_failed_outcoming_messages,
  CAST(coalesce(md.outg, 0) AS INTEGER) AS num_outcoming_messages, CAST(ib.num_inboxes AS INTEGER) AS num_inboxes,
  CAST(coalesce(cn.n, 0) AS INTEGER) AS num_new_contacts, CAST(coalesce(md.act, 0) AS INTEGER) AS num_active_contacts,
  CAST(coalesce(md.cared, 0) AS INTEGER) AS num_cared_contacts, CAST(ct.num_contacts AS INTEGER) AS num_contacts,
  CAST(coalesce(md.convs, 0) AS INTEGER) AS num_active_conversations,
  CAST(cv.num_conversations AS INTEGER) AS num_conversations, days.day AS partition_date
FROM a CROSS JOIN days JOIN u USING (account_id) JOIN ct USING (account_id) JOIN ib USING (account_id)
JOIN cv USING (account_id)
LEFT JOIN ua ON ua.account_id = a.account_id AND ua.day = days.day
LEFT JOIN cn ON cn.account_id = a.account_id AND cn.day = days.day
LEFT JOIN md ON md.account_id = a.account_id AND md.day = days.day"""


FCT_ACCOUNT_AGG_SQL = account_measures_sql("2024-03-31", "2024-03-31")
BACKFILL_ACCOUNT_AGG_SQL = account_measures_sql("2024-01-01", "2024-03-31")
CUBE_ACCOUNT_SQL = f"""WITH f AS ({FCT_ACCOUNT_AGG_SQL}),
d AS (SELECT id, name FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
      etl_inserted DESC) AS _rn FROM accounts) WHERE _rn = 1)
SELECT f.account_id, d.name AS branch_name, f.* EXCLUDE (account_id) FROM f JOIN d ON d.id = f.account_id"""
