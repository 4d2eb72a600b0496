"""Reporting marts, rebuilt in full from the star schema."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions.dates import BUSINESS_UTC_OFFSET_HOURS, date_id, ntz
from quayside.operators.joins import match_longest_prefix, rate_codes
from quayside.operators.versions import rows_at_global_max

SYSTEM_FAILURE_CODE = 131053
RATE_COLUMNS = ("marketing", "utility", "authentication", "authentication_international", "service")
# Template category -> rate-card column that prices it; other categories cost nothing.
CATEGORY_RATE = {
    "MARKETING": "marketing",
    "UTILITY": "utility",
    "AUTHENTICATION": "authentication",
    "AUTHENTICATION-INTERNATIONAL": "authentication_international",
    "SERVICE": "service",
}
COST_SCALE = 5
BILLABLE_STATUSES = (1, 2)


def contact_markets(contacts: DataFrame, prices: DataFrame) -> DataFrame:
    """Each contact whose phone number starts with a listed dialling code, with its market and rates.

    The longest code wins. The longest code length is one number read from the
    fixed-size rate card; it bounds the prefixes generated per contact exactly.
    """
    codes = rate_codes(prices)
    longest = codes.agg(F.max(F.length("code"))).first()[0] or 0
    people = contacts.select(F.col("id").alias("contact_id"), "phone_number")
    if longest == 0:
        return people.limit(0).select(
            "contact_id", "phone_number", *[F.lit(None).cast("string").alias("market")],
            *[F.lit(None).cast("double").alias(c) for c in RATE_COLUMNS], F.lit(None).cast("string").alias("matched_code"),
        )
    matched = match_longest_prefix(people, "contact_id", "phone_number", codes, "code", longest, ["market", *RATE_COLUMNS])
    return matched.withColumnRenamed("code", "matched_code")


def category_price(category: Column) -> Column:
    """The rate of a template category from the joined rate row; NULL for other categories."""
    expr = F.lit(None).cast("double")
    for cat, rate_col in CATEGORY_RATE.items():
        expr = F.when(category == cat, F.col(rate_col)).otherwise(expr)
    return expr


def priced_template_messages(fct_rows: DataFrame, templates: DataFrame, markets: DataFrame) -> DataFrame:
    """Template-resolved messages with their template category and the contact's single rate row."""
    m = fct_rows.filter(F.col("ws_template_id").isNotNull())
    tpl = templates.select(F.col("id").alias("ws_template_id"), "category")
    m = m.join(tpl, "ws_template_id", "inner").join(markets.drop("phone_number"), "contact_id", "inner")
    return m.withColumn("price", category_price(F.col("category")))


def cube_ws_template_status(
    fct_rows: DataFrame, templates: DataFrame, markets: DataFrame, as_of: datetime, hours: int = BUSINESS_UTC_OFFSET_HOURS
) -> DataFrame:
    """Per template and UTC day: status counts, failure counts and cost of billable messages.

    Cost is rounded per (template, day, rate row) and then summed; it is computed in
    decimal so the total does not depend on summation order.
    """
    m = priced_template_messages(fct_rows, templates, markets).withColumn("date_id", date_id(F.to_date("created_at")))
    status = F.col("status")
    code = F.col("ws_error_code")
    fine = m.groupBy("ws_template_id", "date_id", "market").agg(
        F.count_if(status == 0).alias("num_sent"),
        F.count_if(status == 1).alias("num_delivered"),
        F.count_if(status == 2).alias("num_read"),
        F.count_if(code == SYSTEM_FAILURE_CODE).alias("num_failed_due_sys"),
        F.count_if(code.isNotNull() & (code != SYSTEM_FAILURE_CODE)).alias("num_failed_due_ws"),
        F.count_if(status.isin(*BILLABLE_STATUSES)).alias("billable"),
        F.max("price").alias("price"),
    )
    cost = F.coalesce(F.round(F.col("billable") * F.col("price").cast("decimal(20,10)"), COST_SCALE), F.lit(0))
    fine = fine.withColumn("cost", cost.cast("decimal(38,10)"))
    out = fine.groupBy("ws_template_id", "date_id").agg(
        *[F.sum(c).alias(c) for c in ("num_sent", "num_delivered", "num_read", "num_failed_due_sys", "num_failed_due_ws")],
        F.sum("cost").cast("double").alias("total_cost"),
    )
    out = out.withColumns(
        {"month_id": (F.col("date_id") / 100).cast("int"), "etl_inserted": ntz(as_of + timedelta(hours=hours))}
    )
    return schemas.conform(out, schemas.CUBE_WS_TEMPLATE_STATUS)


def cube_account(account_agg: DataFrame, dim_account: DataFrame, day: date) -> DataFrame:
    """The day's account measures with the account name as branch name."""
    rows = account_agg.filter(F.col("partition_date") == F.lit(day))
    names = dim_account.select(F.col("id").alias("account_id"), F.col("name").alias("branch_name"))
    out = rows.join(names, "account_id", "inner")
    return out.select("account_id", "branch_name", *schemas.ACCOUNT_MEASURES, "partition_date")


def cube_active_users_today(daily: DataFrame) -> DataFrame:
    """Rows at the table's greatest date_id and greatest etl_inserted, each taken separately."""
    return rows_at_global_max(daily, ["date_id", "etl_inserted"]).drop("etl_inserted")


def cube_active_users_cumulated(cumulated: DataFrame) -> DataFrame:
    """Rows of the latest load, without the load stamp."""
    return rows_at_global_max(cumulated, ["etl_inserted"]).drop("etl_inserted")


def stg_dim_account(dim_account: DataFrame) -> DataFrame:
    return dim_account.select("id", "name")


def stg_dim_user(dim_user: DataFrame) -> DataFrame:
    return dim_user.select("id", "name", "display_name", "email", "type")


# ---- reference SQL (DuckDB dialect) of rate matching and template cost, for tests ---
def _rates_sql() -> str:
    from quayside.operators.versions import CURRENT_CONTACTS_SQL

    return f"""WITH p AS ({CURRENT_CONTACTS_SQL}),
k0 AS (SELECT market, trim(unnest(string_split(phone_code, ','))) AS code, len(string_split(phone_code, ',')) AS n_codes,
       marketing, utility, authentication, authentication_international, service FROM template_prices),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY n_codes, market) AS _r FROM k0
      WHERE code <> '') WHERE _r = 1),
cm AS (SELECT * FROM (SELECT p.id AS contact_id, p.phone_number, k.* EXCLUDE (_r), row_number() OVER (PARTITION BY p.id
       ORDER BY length(k.code) DESC) AS _r FROM p JOIN k ON starts_with(p.phone_number, k.code)) WHERE _r = 1)
SELECT contact_id, phone_number, market, code AS matched_code, marketing, utility, authentication,
  authentication_international, service FROM cm"""


CONTACT_RATE_MARKET_SQL = f"SELECT contact_id, phone_number, market, matched_code FROM ({_rates_sql()})"


def priced_rows_sql(message_rows_sql: str | None = None) -> str:
    from quayside.plans.messages import ALL_MESSAGE_ROWS_SQL
    from quayside.plans.templates import INFERRED_TEMPLATES_SQL

    return f"""SELECT f.*, t.category, r.market, CASE t.category WHEN 'MARKETING' THEN r.marketing
  WHEN 'UTILITY' THEN r.utility WHEN 'AUTHENTICATION' THEN r.authentication
  WHEN 'AUTHENTICATION-INTERNATIONAL' THEN r.authentication_international WHEN 'SERVICE' THEN r.service END AS price
FROM ({message_rows_sql or ALL_MESSAGE_ROWS_SQL}) f JOIN ({INFERRED_TEMPLATES_SQL}) t ON t.id = f.ws_template_id
JOIN ({_rates_sql()}) r ON r.contact_id = f.contact_id"""


def cube_ws_template_status_sql(message_rows_sql: str | None = None) -> str:
    return f"""WITH x AS ({priced_rows_sql(message_rows_sql)}),
fine AS (SELECT ws_template_id, CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS date_id, market,
  count(*) FILTER (WHERE status = 0) AS s0, count(*) FILTER (WHERE status = 1) AS s1, count(*) FILTER (WHERE status = 2) AS s2,
  count(*) FILTER (WHERE ws_error_code = 131053) AS fs, count(*) FILTER (WHERE ws_error_code <> 131053) AS fw,
  count(*) FILTER (WHERE status IN (1, 2)) AS billable, max(price) AS price FROM x GROUP BY ALL)
SELECT ws_template_id, date_id, date_id // 100 AS month_id, CAST(sum(s0) AS BIGINT) AS num_sent,
  CAST(sum(s1) AS BIGINT) AS num_delivered, CAST(sum(s2) AS BIGINT) AS num_read, CAST(sum(fs) AS BIGINT) AS num_failed_due_sys,
  CAST(sum(fw) AS BIGINT) AS num_failed_due_ws,
  CAST(sum(coalesce(round(billable * CAST(price AS DECIMAL(20, 10)), 5), 0)) AS DOUBLE) AS total_cost,
  TIMESTAMP '2024-03-31 23:00:00' AS etl_inserted
FROM fine GROUP BY ALL"""


CUBE_WS_TEMPLATE_STATUS_SQL = cube_ws_template_status_sql()
