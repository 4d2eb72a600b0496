"""Declared schemas of the star-schema and mart tables.

A table that has never been written reads as an empty frame of its schema, so the
first run of a merge and every later run go through the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "array<int>": ArrayType(IntegerType()),
    "decimal(12,8)": DecimalType(12, 8),
}


def schema(columns: str) -> StructType:
    """A schema from ``"name type, name type"`` using the column types of this warehouse."""
    fields = []
    for part in columns.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name.strip()], True))
    return StructType(fields)


DIM_ACCOUNT = schema("id bigint, name string, created_at timestamp_ntz, updated_at timestamp_ntz")
DIM_USER = schema(
    "id bigint, name string, display_name string, email string, type string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)
DIM_ACCOUNT_USER = schema(
    "account_id bigint, user_id bigint, role int, active_at timestamp_ntz, "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)
DIM_CONTACT = schema(
    "id bigint, account_id bigint, name string, middle_name string, last_name string, email string, "
    "phone_number string, location string, country_code string, created_at timestamp_ntz, updated_at timestamp_ntz"
)
DIM_CHANNEL_WHATSAPP = schema(
    "id bigint, account_id bigint, phone_number string, created_at timestamp_ntz, updated_at timestamp_ntz"
)
DIM_INBOX = schema("id bigint, name string, channel_type string, created_at timestamp_ntz, updated_at timestamp_ntz")
DIM_CAMPAIGN = schema(
    "id bigint, display_id int, title string, campaign_status int, campaign_type int, "
    "scheduled_at timestamp_ntz, created_at timestamp_ntz"
)
DIM_WS_TEMPLATE = schema("id string, name string, status string, category string, language string, header_type string")
DIM_WS_ERROR_CODE = schema("code int, error_type string, description string")
DIM_WS_TEMPLATE_PRICE = schema(
    "market string, currency string, marketing double, utility double, authentication double, "
    "authentication_international double, service double, phone_code string"
)
DIM_DATE = schema(
    "id int, day_of_week int, day_of_month int, day_of_year int, is_last_day_of_month int, is_weekend int, "
    "week_start_id int, week_end_id int, week_of_year int, month int, quarter string, year int, "
    "is_holiday int, unix_timestamp bigint, date date"
)
FCT_MESSAGE = schema(
    "id bigint, user_id bigint, account_id bigint, inbox_id bigint, conversation_id bigint, contact_id bigint, "
    "campaign_id bigint, ws_error_code int, has_media int, ws_template_id string, message_type int, status int, "
    "is_private int, created_at timestamp_ntz, updated_at timestamp_ntz, partition_value date"
)
FCT_CONVERSATION = schema(
    "id bigint, account_id bigint, inbox_id bigint, contact_id bigint, status int, "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)
ACCOUNT_MEASURES = (
    "num_active_users",
    "num_users",
    "num_incoming_messages",
    "num_failed_outcoming_messages",
    "num_outcoming_messages",
    "num_inboxes",
    "num_new_contacts",
    "num_active_contacts",
    "num_cared_contacts",
    "num_contacts",
    "num_active_conversations",
    "num_conversations",
)
FCT_ACCOUNT_AGG = schema("account_id bigint, " + ", ".join(f"{m} int" for m in ACCOUNT_MEASURES) + ", partition_date date")
FCT_ACTIVE_USERS_DAILY = schema(
    "user_id bigint, account_id bigint, date_id int, month_id int, is_active_today int, num_contacts int, "
    "num_messages int, num_contacts_replied int, etl_inserted timestamp_ntz"
)
FCT_ACTIVE_USERS_CUMULATED = schema(
    "user_id bigint, account_id bigint, is_daily_active int, is_weekly_active int, is_monthly_active int, "
    "activity_array string, contact_array string, message_array string, num_contacts_7d int, num_messages_7d int, "
    "num_contacts_30d int, num_messages_30d int, etl_inserted timestamp_ntz"
)
FCT_CAMPAIGN_AGG = schema(
    "campaign_id bigint, inbox_id bigint, account_id bigint, num_contacts int, num_contacts_sent int, "
    "num_contacts_delivered int, num_contacts_seen int, num_contacts_failed int, num_contacts_replied int, "
    "error_codes array<int>, is_done int, scheduled_at timestamp_ntz"
)
FCT_CAMPAIGN_TRANSACTION = schema(
    "campaign_id bigint, inbox_id bigint, account_id bigint, contact_id bigint, message_id bigint, "
    "message_status int, message_error_code int, is_ws_template int, ws_template_id string, "
    "nearest_replied_id bigint, nearest_replied_created_at timestamp_ntz, campaign_status int, is_done int, "
    "scheduled_at timestamp_ntz"
)
CUBE_WS_TEMPLATE_STATUS = schema(
    "ws_template_id string, date_id int, month_id int, num_sent bigint, num_delivered bigint, num_read bigint, "
    "num_failed_due_sys bigint, num_failed_due_ws bigint, total_cost double, etl_inserted timestamp_ntz"
)

TABLE_SCHEMAS = {
    "dim_account": DIM_ACCOUNT,
    "dim_user": DIM_USER,
    "dim_account_user": DIM_ACCOUNT_USER,
    "dim_contact": DIM_CONTACT,
    "dim_channel_whatsapp": DIM_CHANNEL_WHATSAPP,
    "dim_inbox": DIM_INBOX,
    "dim_campaign": DIM_CAMPAIGN,
    "dim_ws_template": DIM_WS_TEMPLATE,
    "dim_ws_error_code": DIM_WS_ERROR_CODE,
    "dim_ws_template_price": DIM_WS_TEMPLATE_PRICE,
    "dim_date": DIM_DATE,
    "fct_message": FCT_MESSAGE,
    "fct_conversation": FCT_CONVERSATION,
    "fct_account_agg": FCT_ACCOUNT_AGG,
    "fct_active_users_daily": FCT_ACTIVE_USERS_DAILY,
    "fct_active_users_cumulated": FCT_ACTIVE_USERS_CUMULATED,
    "fct_campaign_agg": FCT_CAMPAIGN_AGG,
    "fct_campaign_transaction": FCT_CAMPAIGN_TRANSACTION,
}


def conform(df: DataFrame, target: StructType) -> DataFrame:
    """Select ``target``'s columns in order, casting each; absent columns become NULL."""
    present = set(df.columns)
    return df.select(
        *[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in target.fields]
    )
