"""Type-1 dimensions: each function takes the stored state and the bronze rows and
returns the next state. Stored states start empty (see ``quayside.schemas``).

Every source is first reduced to one row per key, so the merge join never fans out.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions.dates import date_id, epoch_seconds, iso_week_start
from quayside.operators.merge import insert_if_absent, upsert_columns, upsert_if_changed
from quayside.operators.versions import latest_versions, top1_per_key


def _one_per_id(df: DataFrame) -> DataFrame:
    order = [c for c in ("updated_at", "etl_inserted") if c in df.columns]
    return latest_versions(df, ("id",), order) if order else df


def dim_account(tgt: DataFrame, accounts: DataFrame) -> DataFrame:
    src = schemas.conform(_one_per_id(accounts), schemas.DIM_ACCOUNT)
    return upsert_if_changed(tgt, src, ["id"], ["updated_at"], ["name", "updated_at"])


def dim_user(tgt: DataFrame, users: DataFrame) -> DataFrame:
    src = schemas.conform(_one_per_id(users), schemas.DIM_USER)
    return upsert_if_changed(tgt, src, ["id"], ["updated_at"], ["name", "display_name", "email", "type", "updated_at"])


def dim_account_user(tgt: DataFrame, account_users: DataFrame) -> DataFrame:
    """One membership per (account, agent): the row with the greatest updated_at, then id."""
    rows = account_users.filter(F.col("account_id").isNotNull() & F.col("user_id").isNotNull())
    rows = top1_per_key(rows, ["account_id", "user_id"], [F.col("updated_at").desc_nulls_last(), F.col("id").desc()])
    src = schemas.conform(rows, schemas.DIM_ACCOUNT_USER)
    return upsert_if_changed(tgt, src, ["account_id", "user_id"], ["updated_at"], ["role", "updated_at"])


def dim_contact(tgt: DataFrame, contacts: DataFrame) -> DataFrame:
    """Current version per contact; a changed updated_at replaces all but created_at."""
    src = schemas.conform(_one_per_id(contacts), schemas.DIM_CONTACT)
    update = [c for c in schemas.DIM_CONTACT.fieldNames() if c not in ("id", "created_at")]
    return upsert_if_changed(tgt, src, ["id"], ["updated_at"], update)


def dim_channel_whatsapp(tgt: DataFrame, channels: DataFrame) -> DataFrame:
    """Phone number and updated_at always refresh; account_id is set on insert only."""
    src = schemas.conform(_one_per_id(channels), schemas.DIM_CHANNEL_WHATSAPP)
    return upsert_columns(tgt, src, ["id"], ["phone_number", "updated_at"])


def dim_inbox(tgt: DataFrame, inboxes: DataFrame) -> DataFrame:
    src = schemas.conform(_one_per_id(inboxes), schemas.DIM_INBOX)
    return upsert_if_changed(tgt, src, ["id"], ["updated_at"], ["name", "channel_type", "updated_at"])


def dim_campaign(tgt: DataFrame, campaigns: DataFrame) -> DataFrame:
    src = schemas.conform(_one_per_id(campaigns), schemas.DIM_CAMPAIGN)
    return upsert_columns(tgt, src, ["id"], ["title", "campaign_status"])


CALENDAR_START = date(2010, 1, 1)
CALENDAR_END = date(2030, 12, 31)


def calendar(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` with its keys and calendar parts.

    ``day_of_week`` runs Monday 1 to Sunday 7; ``week_of_year`` is the ISO week while
    ``year`` is the calendar year; ``unix_timestamp`` is midnight UTC in epoch seconds.
    """
    n_days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    days = spark.range(n_days).select(d.alias("date"))
    week_start = iso_week_start(F.col("date"))
    dow = F.weekday("date") + 1
    return days.select(
        date_id(F.col("date")).alias("id"),
        dow.cast("int").alias("day_of_week"),
        F.dayofmonth("date").alias("day_of_month"),
        F.dayofyear("date").alias("day_of_year"),
        (F.last_day("date") == F.col("date")).cast("int").alias("is_last_day_of_month"),
        (dow >= 6).cast("int").alias("is_weekend"),
        date_id(week_start).alias("week_start_id"),
        date_id(F.date_add(week_start, 6)).alias("week_end_id"),
        F.weekofyear("date").alias("week_of_year"),
        (F.year("date") * 100 + F.month("date")).cast("int").alias("month"),
        F.concat(F.year("date").cast("string"), F.lit("Q"), F.quarter("date").cast("string")).alias("quarter"),
        F.year("date").alias("year"),
        F.lit(0).alias("is_holiday"),
        epoch_seconds(F.col("date").cast("timestamp_ntz")).alias("unix_timestamp"),
        F.col("date"),
    )


def dim_date(tgt: DataFrame, spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Insert-only calendar: days already stored are never rewritten."""
    return insert_if_absent(tgt, schemas.conform(calendar(spark, start, end), schemas.DIM_DATE), ["id"])


def dim_ws_error_code(error_codes: DataFrame) -> DataFrame:
    """Provider error lookup, every row kept; replaced in full on each load."""
    return schemas.conform(error_codes, schemas.DIM_WS_ERROR_CODE)


def dim_ws_template_price(template_prices: DataFrame) -> DataFrame:
    """Rate card by market, every row kept; replaced in full on each load."""
    return schemas.conform(template_prices, schemas.DIM_WS_TEMPLATE_PRICE)


# ---- reference SQL (DuckDB dialect) of a first load into empty dimensions, for tests ----
def _first_load_sql(table: str, columns: str, order: str = "updated_at DESC NULLS LAST, etl_inserted DESC") -> str:
    return (
        f"SELECT {columns} FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {order}) AS _rn "
        f"FROM {table}) WHERE _rn = 1"
    )


DIM_ACCOUNT_SQL = _first_load_sql("accounts", "id, name, created_at, updated_at")
DIM_USER_SQL = _first_load_sql("users", "id, name, display_name, email, type, created_at, updated_at")
DIM_CONTACT_SQL = _first_load_sql(
    "contacts",
    "id, account_id, name, middle_name, last_name, email, phone_number, location, country_code, created_at, updated_at",
)
DIM_CHANNEL_WHATSAPP_SQL = _first_load_sql("channel_whatsapp", "id, account_id, phone_number, created_at, updated_at")
DIM_INBOX_SQL = _first_load_sql("inboxes", "id, name, channel_type, created_at, updated_at")
DIM_CAMPAIGN_SQL = _first_load_sql(
    "campaigns", "id, display_id, title, campaign_status, campaign_type, scheduled_at, created_at"
)
DIM_ACCOUNT_USER_SQL = (
    "SELECT account_id, user_id, role, active_at, created_at, updated_at FROM (SELECT *, row_number() OVER "
    "(PARTITION BY account_id, user_id ORDER BY updated_at DESC NULLS LAST, id DESC) AS _rn FROM account_users "
    "WHERE account_id IS NOT NULL AND user_id IS NOT NULL) WHERE _rn = 1"
)
DIM_WS_ERROR_CODE_SQL = "SELECT code, error_type, description FROM error_codes"
DIM_WS_TEMPLATE_PRICE_SQL = (
    "SELECT market, currency, marketing, utility, authentication, authentication_international, service, phone_code "
    "FROM template_prices"
)
