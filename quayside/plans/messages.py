"""Message and conversation facts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions.dates import month_id, ntz
from quayside.functions.json import (
    ERROR_CODE_SQL,
    EXTERNAL_ERROR_SQL,
    error_code,
    external_error,
    integer_text,
    parse_additional_attributes,
)
from quayside.operators.joins import exists_flag
from quayside.operators.merge import changed, upsert, upsert_if_changed
from quayside.operators.versions import CURRENT_CONVERSATIONS_SQL, CURRENT_MESSAGES_SQL
from quayside.plans.templates import DEFAULT_CATEGORY, DEFAULT_LANGUAGE, INFERRED_TEMPLATES_SQL, PARAMS_JSON

MESSAGE_LOOKBACK_DAYS = 30
MESSAGE_UPDATE_COLUMNS = (
    "campaign_id",
    "ws_template_id",
    "status",
    "ws_error_code",
    "has_media",
    "updated_at",
    "partition_value",
)


def resolve_template(messages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add ``ws_template_id`` to messages that carry parsed template fields.

    A message naming a template id resolves to that id if the dimension lists it and
    to NULL otherwise. A message without an id resolves by (name, category,
    language), missing category and language taking the same defaults as inference,
    to the greatest matching id compared as text. Both lookups are keyed joins on the
    template dimension; Spark broadcasts it at run time when it is small.
    """
    by_id = templates.select(F.col("id").alias("_tpl_by_id")).distinct()
    by_key = templates.groupBy(
        F.col("name").alias("_k_name"), F.col("category").alias("_k_category"), F.col("language").alias("_k_language")
    ).agg(F.max("id").alias("_tpl_by_key"))
    m = messages.join(by_id, messages["tp_id"] == by_id["_tpl_by_id"], "left")
    m = m.join(
        by_key,
        (m["tp_id"].isNull())
        & (m["tp_name"] == by_key["_k_name"])
        & (F.coalesce(m["tp_category"], F.lit(DEFAULT_CATEGORY)) == by_key["_k_category"])
        & (F.coalesce(m["tp_language"], F.lit(DEFAULT_LANGUAGE)) == by_key["_k_language"]),
        "left",
    )
    ws = F.when(F.col("tp_id").isNotNull(), F.col("_tpl_by_id")).otherwise(F.col("_tpl_by_key"))
    return m.withColumn("ws_template_id", ws).drop("_tpl_by_id", "_tpl_by_key", "_k_name", "_k_category", "_k_language")


def with_template_fields(messages: DataFrame) -> DataFrame:
    aa = parse_additional_attributes("additional_attributes")
    tp = aa.getField("template_params")
    return messages.withColumns(
        {
            "campaign_id": integer_text(aa.getField("campaign_id")),
            "tp_id": tp.getField("id"),
            "tp_name": tp.getField("name"),
            "tp_category": tp.getField("category"),
            "tp_language": tp.getField("language"),
        }
    )


def known_error_code(messages: DataFrame, error_codes: DataFrame) -> DataFrame:
    """Add ``ws_error_code``: the provider code of the message's error, kept only if listed.

    The error lookup is a fixed-size seed, so it is broadcast.
    """
    coded = messages.withColumn("_code", error_code(external_error("content_attributes")))
    listed = F.broadcast(error_codes.select(F.col("code").alias("_listed")).distinct())
    coded = coded.join(listed, coded["_code"] == listed["_listed"], "left")
    return coded.withColumn("ws_error_code", F.col("_listed")).drop("_code", "_listed")


def message_rows(
    messages: DataFrame,
    conversations: DataFrame,
    attachments: DataFrame,
    templates: DataFrame,
    error_codes: DataFrame,
) -> DataFrame:
    """Current messages with contact, campaign, template, media flag and known error code."""
    conv = conversations.select(F.col("id").alias("_conv_id"), F.col("contact_id"))
    # The JSON texts are parsed before the joins, so that only the fields read from them are shuffled.
    m = known_error_code(with_template_fields(messages), error_codes).drop("additional_attributes", "content_attributes")
    m = m.join(conv, m["conversation_id"] == conv["_conv_id"], "inner").drop("_conv_id")
    m = resolve_template(m, templates)
    m = exists_flag(m, "id", attachments, "message_id", "has_media")
    m = m.withColumns(
        {
            "user_id": F.col("sender_id"),
            "is_private": F.when(F.col("private"), 1).otherwise(0),
        }
    )
    return schemas.conform(m, schemas.FCT_MESSAGE)


def updated_within(messages: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Rows updated within ``days`` before ``as_of``, or after it."""
    return messages.filter(F.col("updated_at") >= ntz(as_of - timedelta(days=days)))


def merge_messages(tgt: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge on id: a changed updated_at or template refreshes the mutable columns."""
    return upsert(tgt, batch, ["id"], list(MESSAGE_UPDATE_COLUMNS), changed("updated_at", "ws_template_id"))


def message_month(df: DataFrame) -> DataFrame:
    """Storage partition of the message fact: yyyyMM of created_at, which never changes."""
    return df.withColumn("created_month", month_id(F.to_date("created_at")))


def fct_conversation(tgt: DataFrame, conversations: DataFrame) -> DataFrame:
    """Merge on id; status and updated_at change only when the status changes."""
    src = schemas.conform(conversations, schemas.FCT_CONVERSATION)
    return upsert_if_changed(tgt, src, ["id"], ["status"], ["status", "updated_at"])


# ---- reference SQL (DuckDB dialect) of the message fact, for tests ------------------
def message_fact_sql(updated_since: str | None, join_conversations: bool = True) -> str:
    """Reference SQL of the fact's rows; ``updated_since`` is the lookback bound as text, or None."""
    scope = f"WHERE m.updated_at >= TIMESTAMP '{updated_since}'" if updated_since else ""
    code = ERROR_CODE_SQL.format(err=f"({EXTERNAL_ERROR_SQL})")
    return f"""WITH t AS ({INFERRED_TEMPLATES_SQL}), m AS ({CURRENT_MESSAGES_SQL}), c AS ({CURRENT_CONVERSATIONS_SQL}),
x AS (SELECT m.*, {"c.contact_id" if join_conversations else "NULL::BIGINT AS contact_id"},
        CASE WHEN json_valid(m.additional_attributes)
        THEN from_json(m.additional_attributes, '{PARAMS_JSON}') END AS aa, {code} AS code
      FROM m {"JOIN c ON m.conversation_id = c.id" if join_conversations else ""} {scope})
SELECT x.id, x.sender_id AS user_id, x.account_id, x.inbox_id, x.conversation_id, x.contact_id,
  TRY_CAST(trim(x.aa.campaign_id) AS BIGINT) AS campaign_id,
  CASE WHEN x.code IN (SELECT code FROM error_codes) THEN x.code END AS ws_error_code,
  CASE WHEN x.id IN (SELECT message_id FROM attachments WHERE message_id IS NOT NULL) THEN 1 ELSE 0 END AS has_media,
  CASE WHEN x.aa.template_params.id IS NOT NULL THEN (SELECT max(t.id) FROM t WHERE t.id = x.aa.template_params.id)
    ELSE (SELECT max(t.id) FROM t WHERE t.name = x.aa.template_params.name
      AND t.category = coalesce(x.aa.template_params.category, 'UTILITY')
      AND t.language = coalesce(x.aa.template_params.language, 'en')) END AS ws_template_id,
  x.message_type, x.status, CASE WHEN x.private THEN 1 ELSE 0 END AS is_private, x.created_at, x.updated_at,
  x.partition_value
FROM x"""


FCT_MESSAGE_SQL = message_fact_sql("2024-03-01 16:00:00")
ALL_MESSAGE_ROWS_SQL = message_fact_sql(None)
FCT_CONVERSATION_SQL = (
    "SELECT id, account_id, inbox_id, contact_id, status, created_at, updated_at FROM (SELECT *, row_number() OVER "
    "(PARTITION BY id ORDER BY updated_at DESC NULLS LAST, etl_inserted DESC) AS _rn FROM support_conversations) "
    "WHERE _rn = 1"
)
