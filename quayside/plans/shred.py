"""Shredding JSON and loosely typed message fields into typed columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.cleanse import date_key_or_today, epoch_text, flag, iso_date, lenient_float, lenient_int
from quayside.functions.dates import local_date, epoch_seconds
from quayside.functions.json import header_type, integer_text, parse_additional_attributes


def message_template_params(messages: DataFrame) -> DataFrame:
    """One row per message whose additional_attributes holds a template_params object."""
    aa = parse_additional_attributes("additional_attributes")
    params = F.get_json_object("additional_attributes", "$.template_params.header_params")
    m = messages.select("id", "inbox_id", aa.alias("aa"), F.json_array_length(params).alias("num_header_params")).filter(F.col("aa.template_params").isNotNull())
    hp = F.col("aa.template_params.header_params")
    return m.select(
        "id",
        "inbox_id",
        F.col("aa.template_params.id").alias("template_id"),
        F.col("aa.template_params.name").alias("template_name"),
        F.col("aa.template_params.category").alias("template_category"),
        F.col("aa.template_params.language").alias("template_language"),
        "num_header_params",
        header_type(hp).alias("header_type"),
        integer_text(F.col("aa.campaign_id")).alias("campaign_id"),
    )


def coerce_message_fields(messages: DataFrame) -> DataFrame:
    """Campaign id as a lenient integer, the private flag as 0/1 and status as a double, with defaults."""
    campaign = F.get_json_object("additional_attributes", "$.campaign_id")
    return messages.select(
        "id",
        lenient_int(campaign).alias("campaign_id"),
        flag(F.col("private").cast("string")).alias("is_private_flag"),
        lenient_float(F.col("status")).alias("status_value"),
    )


def render_message_times(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Epoch seconds and text of created_at, ISO load day and the integer date key (UTC throughout)."""
    return messages.select(
        "id",
        epoch_seconds(F.col("created_at")).alias("created_epoch"),
        epoch_text(F.col("created_at")).alias("created_text"),
        iso_date(F.col("partition_value")).alias("load_day_iso"),
        date_key_or_today(F.col("created_at"), local_date(as_of, 0)).alias("created_date_id"),
    )


# ---- reference SQL (DuckDB dialect) of the shredding and cleansing jobs, for tests ----
_CURRENT = (
    "SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, "
    "etl_inserted DESC) AS _rn FROM {table}) WHERE _rn = 1"
)
MESSAGE_TEMPLATE_PARAMS_SQL = f"""WITH m AS ({_CURRENT.format(table="messages")}),
j AS (SELECT id, inbox_id, additional_attributes::JSON AS a FROM m WHERE json_valid(additional_attributes)
      AND json_type(additional_attributes::JSON) = 'OBJECT'
      AND json_type(additional_attributes::JSON -> '$.template_params') = 'OBJECT')
SELECT id, inbox_id, a ->> '$.template_params.id' AS template_id, a ->> '$.template_params.name' AS template_name,
  a ->> '$.template_params.category' AS template_category, a ->> '$.template_params.language' AS template_language,
  CAST(json_array_length(a -> '$.template_params.header_params') AS INTEGER) AS num_header_params,
  upper(a ->> '$.template_params.header_params[0].type') AS header_type,
  TRY_CAST(trim(a ->> '$.campaign_id') AS BIGINT) AS campaign_id
FROM j"""

COERCE_COLUMNS_SQL = f"""WITH m AS ({_CURRENT.format(table="messages")}),
c AS (SELECT *, CASE WHEN json_valid(additional_attributes) THEN additional_attributes::JSON ->> '$.campaign_id' END AS cid
      FROM m)
SELECT id, coalesce(CASE WHEN regexp_full_match(trim(cid), '[+-]?[0-9]+') THEN TRY_CAST(trim(cid) AS BIGINT) END, -999)
  AS campaign_id, CASE WHEN private THEN 1 ELSE 0 END AS is_private_flag,
  coalesce(CAST(status AS DOUBLE), -999.0) AS status_value
FROM c"""

CONVERT_UNITS_SQL = f"""WITH m AS ({_CURRENT.format(table="messages")})
SELECT id, CAST(floor(epoch(created_at)) AS BIGINT) AS created_epoch,
  strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_text, strftime(partition_value, '%Y-%m-%d') AS load_day_iso,
  coalesce(CAST(strftime(created_at, '%Y%m%d') AS INTEGER), 20240331) AS created_date_id
FROM m"""

FILL_SENTINELS_SQL = f"""WITH m AS ({_CURRENT.format(table="messages")})
SELECT coalesce(id, -999) AS id, coalesce(account_id, -999) AS account_id, coalesce(inbox_id, -999) AS inbox_id,
  coalesce(conversation_id, -999) AS conversation_id, coalesce(sender_type, 'Unknown') AS sender_type,
  coalesce(sender_id, -999) AS sender_id, coalesce(message_type, -999) AS message_type, coalesce(status, -999) AS status,
  coalesce(private, false) AS private, coalesce(content, 'Unknown') AS content,
  coalesce(additional_attributes, 'Unknown') AS additional_attributes,
  coalesce(content_attributes, 'Unknown') AS content_attributes,
  coalesce(created_at, TIMESTAMP '1000-10-10 00:00:00') AS created_at,
  coalesce(updated_at, TIMESTAMP '1000-10-10 00:00:00') AS updated_at,
  coalesce(partition_value, DATE '1000-10-10') AS partition_value,
  coalesce(etl_inserted, TIMESTAMP '1000-10-10 00:00:00') AS etl_inserted
FROM m"""
