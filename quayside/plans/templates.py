"""WhatsApp template identity: templates listed by channels, and templates inferred from messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions.json import CHANNEL_TEMPLATES, channel_header_type, header_type, one_value, parse_additional_attributes
from quayside.operators.joins import first_by_max
from quayside.operators.merge import upsert_columns
from quayside.operators.versions import top1_per_key

WHATSAPP_CHANNEL_TYPE = "Channel::Whatsapp"
INFERRED_STATUS = "APPROVED"
DEFAULT_CATEGORY = "UTILITY"
DEFAULT_LANGUAGE = "en"
TEMPLATE_KEY_SEPARATOR = "|"


def channel_template_elements(channels: DataFrame) -> DataFrame:
    """Every element of every channel's template list; NULL, empty or unparsable lists and lone objects give none."""
    text = F.col("message_templates")
    listed = F.when(F.json_array_length(text).isNotNull(), one_value(text))
    return channels.select(
        F.col("id").alias("channel_id"),
        F.col("account_id"),
        F.explode(F.from_json(listed, CHANNEL_TEMPLATES)).alias("t"),
    ).select(
        "channel_id",
        "account_id",
        F.col("t.id").alias("id"),
        F.col("t.name").alias("name"),
        F.col("t.status").alias("status"),
        F.col("t.category").alias("category"),
        F.col("t.language").alias("language"),
        channel_header_type(F.col("t.components")).alias("header_type"),
    )


def listed_templates(channels: DataFrame, inboxes: DataFrame) -> DataFrame:
    """Templates of channels that have a WhatsApp inbox in the same account, one row per id.

    Within an inbox, equal (name, status, category, language) keep the greatest id
    compared as text; an id listed by several inboxes keeps the lowest inbox's row.
    """
    wa = inboxes.filter(F.col("channel_type") == WHATSAPP_CHANNEL_TYPE).select(
        F.col("id").alias("inbox_id"), "channel_id", "account_id"
    )
    elements = channel_template_elements(channels).filter(F.col("id").isNotNull())
    paired = elements.join(wa, on=["channel_id", "account_id"], how="inner")
    per_inbox = top1_per_key(
        paired, ["inbox_id", "name", "status", "category", "language"], [F.col("id").desc()]
    )
    order = [F.col("inbox_id").asc()] + [F.col(c).asc_nulls_last() for c in ("name", "status", "category", "language")]
    one_per_id = top1_per_key(per_inbox, ["id"], order)
    return schemas.conform(one_per_id, schemas.DIM_WS_TEMPLATE)


def dim_ws_template(tgt: DataFrame, channels: DataFrame, inboxes: DataFrame) -> DataFrame:
    """Merge listed templates on id; matched rows always take the new values."""
    src = listed_templates(channels, inboxes)
    return upsert_columns(tgt, src, ["id"], ["name", "status", "category", "language", "header_type"])


def template_candidates(messages: DataFrame, inboxes: DataFrame) -> DataFrame:
    """Templates named by messages of existing inboxes, one per (inbox, name, raw category, raw language).

    Each keeps the values of its highest message id; defaults fill category and language.
    """
    tp = parse_additional_attributes("additional_attributes").getField("template_params")
    named = messages.select(
        F.col("id").alias("message_id"),
        "inbox_id",
        tp.getField("id").alias("tpl_id"),
        tp.getField("name").alias("name"),
        tp.getField("category").alias("raw_category"),
        tp.getField("language").alias("raw_language"),
        header_type(tp.getField("header_params")).alias("header_type"),
    ).filter(F.col("name").isNotNull())
    named = named.join(inboxes.select(F.col("id").alias("inbox_id")), on="inbox_id", how="left_semi")
    best = first_by_max(
        named, ["inbox_id", "name", "raw_category", "raw_language"], ["message_id"], ["message_id", "tpl_id", "header_type"]
    )
    return best.select(
        "message_id",
        "tpl_id",
        "name",
        F.coalesce("raw_category", F.lit(DEFAULT_CATEGORY)).alias("category"),
        F.coalesce("raw_language", F.lit(DEFAULT_LANGUAGE)).alias("language"),
        "header_type",
    )


def inferred_template_id(name: F.Column, category: F.Column, language: F.Column) -> F.Column:
    """Stable id for a template that messages name without an id: MD5 of its natural key."""
    return F.md5(F.concat_ws(TEMPLATE_KEY_SEPARATOR, name, category, language))


def infer_missing_templates(dim: DataFrame, messages: DataFrame, inboxes: DataFrame) -> DataFrame:
    """The template dimension plus templates that messages use but no channel lists.

    A candidate with an id is added when that id is new (values of its highest
    message); one without an id is added under a hashed id when its (name, category,
    language) is new. Existing rows are never updated.
    """
    cand = template_candidates(messages, inboxes)
    with_id = first_by_max(
        cand.filter(F.col("tpl_id").isNotNull()), ["tpl_id"], ["message_id"], ["name", "category", "language", "header_type"]
    ).withColumnRenamed("tpl_id", "id")
    with_id = with_id.join(dim.select("id"), on="id", how="left_anti")
    no_id = first_by_max(
        cand.filter(F.col("tpl_id").isNull()), ["name", "category", "language"], ["message_id"], ["header_type"]
    )
    known_keys = dim.select(
        F.col("name").alias("k_name"), F.col("category").alias("k_category"), F.col("language").alias("k_language")
    )
    no_id = no_id.join(
        known_keys,
        on=[
            no_id["name"].eqNullSafe(known_keys["k_name"]),
            no_id["category"].eqNullSafe(known_keys["k_category"]),
            no_id["language"].eqNullSafe(known_keys["k_language"]),
        ],
        how="left_anti",
    ).withColumn("id", inferred_template_id(F.col("name"), F.col("category"), F.col("language")))
    added = with_id.unionByName(no_id).withColumn("status", F.lit(INFERRED_STATUS))
    return dim.unionByName(schemas.conform(added, schemas.DIM_WS_TEMPLATE))


# ---- reference SQL (DuckDB dialect) of template identity, for tests ----------------
_TEMPLATE_JSON = (
    '[{"id":"VARCHAR","name":"VARCHAR","status":"VARCHAR","category":"VARCHAR","language":"VARCHAR",'
    '"components":[{"format":"VARCHAR"}]}]'
)
PARAMS_JSON = (
    '{"campaign_id":"VARCHAR","template_params":{"id":"VARCHAR","name":"VARCHAR","category":"VARCHAR",'
    '"language":"VARCHAR","header_params":[{"type":"VARCHAR"}]}}'
)
LISTED_TEMPLATES_SQL = f"""SELECT id, name, status, category, language, header_type FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY inbox_id, name NULLS LAST, status NULLS LAST,
    category NULLS LAST, language NULLS LAST) AS _r2 FROM (
    SELECT *, row_number() OVER (PARTITION BY inbox_id, name, status, category, language ORDER BY id DESC) AS _r1 FROM (
      SELECT i.id AS inbox_id, t.id, t.name, t.status, t.category, t.language,
        CASE WHEN t.components[1].format <> 'TEXT' THEN t.components[1].format END AS header_type
      FROM (SELECT id AS channel_id, account_id, unnest(from_json(message_templates, '{_TEMPLATE_JSON}')) AS t
            FROM channel_whatsapp WHERE json_valid(message_templates)
              AND json_type(message_templates::JSON) = 'ARRAY') e
      JOIN inboxes i ON i.channel_type = 'Channel::Whatsapp' AND i.channel_id = e.channel_id
        AND i.account_id = e.account_id
      WHERE t.id IS NOT NULL) WHERE TRUE) WHERE _r1 = 1) WHERE _r2 = 1"""

INFERRED_TEMPLATES_SQL = f"""WITH d AS ({LISTED_TEMPLATES_SQL}),
m AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
      etl_inserted DESC) AS _rn FROM messages) WHERE _rn = 1),
p AS (SELECT m.id AS message_id, m.inbox_id, from_json(m.additional_attributes, '{PARAMS_JSON}').template_params AS tp
      FROM m WHERE json_valid(m.additional_attributes) AND m.inbox_id IN (SELECT id FROM inboxes)),
c0 AS (SELECT message_id, inbox_id, tp.id AS tpl_id, tp.name AS name, tp.category AS raw_category,
       tp.language AS raw_language, upper(tp.header_params[1].type) AS header_type FROM p WHERE tp.name IS NOT NULL),
c AS (SELECT message_id, tpl_id, name, coalesce(raw_category, 'UTILITY') AS category,
      coalesce(raw_language, 'en') AS language, header_type FROM (SELECT *, row_number() OVER (PARTITION BY inbox_id,
      name, raw_category, raw_language ORDER BY message_id DESC) AS _r FROM c0) WHERE _r = 1),
wi AS (SELECT tpl_id AS id, name, 'APPROVED' AS status, category, language, header_type FROM (SELECT *, row_number()
       OVER (PARTITION BY tpl_id ORDER BY message_id DESC) AS _r FROM c WHERE tpl_id IS NOT NULL) WHERE _r = 1
       AND tpl_id NOT IN (SELECT id FROM d)),
ni AS (SELECT md5(name || '|' || category || '|' || language) AS id, name, 'APPROVED' AS status, category, language,
       header_type FROM (SELECT *, row_number() OVER (PARTITION BY name, category, language ORDER BY message_id DESC)
       AS _r FROM c WHERE tpl_id IS NULL) x WHERE _r = 1 AND NOT EXISTS (SELECT 1 FROM d WHERE d.name IS NOT DISTINCT FROM
       x.name AND d.category IS NOT DISTINCT FROM x.category AND d.language IS NOT DISTINCT FROM x.language))
SELECT * FROM d UNION ALL SELECT * FROM wi UNION ALL SELECT * FROM ni"""
