"""Agent activity: a dense agent x account x day fact and its daily/weekly/monthly summary.

Messages are aggregated to (agent, account, day) before they meet the day spine,
so the spine join is keyed on all three columns and never concentrates a hot
account in one task.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions.dates import (
    BUSINESS_UTC_OFFSET_HOURS,
    EPOCH_DAY,
    date_from_id,
    date_id,
    local_date,
    local_day,
    ntz,
)
from quayside.operators.joins import day_spine
from quayside.operators.versions import latest_versions

WEEK_SPAN_DAYS = 8
HISTORY_DAYS = 31
SHORT_SUM_DAYS = 7
ARRAY_SEPARATOR = ", "


def memberships(account_users: DataFrame) -> DataFrame:
    """One (account, agent) pair per membership without NULLs, with its earliest created_at."""
    pairs = account_users.filter(F.col("account_id").isNotNull() & F.col("user_id").isNotNull())
    return pairs.groupBy("account_id", "user_id").agg(F.min("created_at").alias("created_at"))


def fct_active_users_daily(
    account_users: DataFrame,
    messages: DataFrame,
    conversations: DataFrame,
    as_of: datetime,
    hours: int = BUSINESS_UTC_OFFSET_HOURS,
    since: date | None = None,
) -> DataFrame:
    """One row per membership and local day after the membership's creation day through today.

    ``messages`` and ``conversations`` are current versions; messages join their
    conversation on its id. ``since`` limits the rebuilt days for routine runs.
    """
    today = local_date(as_of, hours)
    conv = conversations.select(
        F.col("id").alias("_c_id"),
        F.col("account_id").alias("conv_account_id"),
        F.col("contact_id"),
        F.col("assignee_id"),
    )
    m = messages.select("account_id", "conversation_id", "sender_id", "message_type", "created_at")
    m = m.join(conv, m["conversation_id"] == conv["_c_id"], "inner").withColumn("day", local_day(F.col("created_at"), hours))
    m = m.filter(F.col("day") <= F.lit(today))
    if since is not None:
        m = m.filter(F.col("day") >= F.lit(since))
    sent = m.filter(F.col("sender_id").isNotNull()).groupBy(
        F.col("sender_id").alias("user_id"), "account_id", "day"
    ).agg(
        F.count(F.lit(1)).alias("num_messages"),
        F.count_distinct(F.when(F.col("message_type") == 1, F.col("contact_id"))).alias("num_contacts"),
    )
    replied = (
        m.filter((F.col("message_type") == 0) & F.col("assignee_id").isNotNull())
        .groupBy(F.col("assignee_id").alias("user_id"), F.col("conv_account_id").alias("account_id"), "day")
        .agg(F.count_distinct("contact_id").alias("num_contacts_replied"))
    )
    first_day = F.date_add(local_day(F.col("created_at"), hours), 1)
    if since is not None:
        first_day = F.greatest(first_day, F.lit(since))
    spine = day_spine(memberships(account_users), first_day, F.lit(today)).drop("created_at")
    out = spine.join(sent, ["user_id", "account_id", "day"], "left").join(replied, ["user_id", "account_id", "day"], "left")
    out = out.fillna(0, ["num_messages", "num_contacts", "num_contacts_replied"])
    did = date_id(F.col("day"))
    return schemas.conform(
        out.withColumns(
            {
                "date_id": did,
                "month_id": (did / 100).cast("int"),
                "is_active_today": (F.col("num_messages") > 0).cast("int"),
                "etl_inserted": ntz(as_of),
            }
        ),
        schemas.FCT_ACTIVE_USERS_DAILY,
    )


def _history(values: str) -> F.Column:
    """The 31 daily values newest first, 0 where no daily row exists."""
    by_offset = F.map_from_entries(F.collect_list(F.struct(F.col("offset"), F.col(values))))
    return F.transform(F.sequence(F.lit(0), F.lit(HISTORY_DAYS - 1)), lambda i: F.coalesce(by_offset[i], F.lit(0)))


def _sum_first(arr: str, n: int) -> F.Column:
    return F.aggregate(F.slice(F.col(arr), 1, n), F.lit(0), lambda acc, x: acc + x)


def fct_active_users_cumulated(daily: DataFrame, as_of: datetime, hours: int = BUSINESS_UTC_OFFSET_HOURS) -> DataFrame:
    """Daily, weekly (8-day) and monthly flags plus 31-day histories for today.

    Only the latest load of each (agent, account, day) counts. Each agent's history
    is at most 31 rows, so the per-agent grouping is bounded.
    """
    today = local_date(as_of, hours)
    today_id = int(today.strftime("%Y%m%d"))
    month_start = today.replace(day=1)
    rows = latest_versions(daily, ("user_id", "account_id", "date_id"), ("etl_inserted",))
    rows = rows.withColumn("day", date_from_id(F.col("date_id")))
    rows = rows.withColumn("offset", F.datediff(F.lit(today), F.col("day"))).filter(
        (F.col("offset") >= 0) & (F.col("offset") < HISTORY_DAYS)
    )
    active = F.col("is_active_today") == 1
    grouped = rows.groupBy("user_id", "account_id").agg(
        F.max(F.when(F.col("date_id") == today_id, 1).otherwise(0)).alias("_has_today"),
        F.max(F.when((F.col("date_id") == today_id) & active, 1).otherwise(0)).alias("is_daily_active"),
        F.max(F.when((F.col("offset") < WEEK_SPAN_DAYS) & active, 1).otherwise(0)).alias("is_weekly_active"),
        F.max(F.when((F.col("day") >= F.lit(month_start)) & active, 1).otherwise(0)).alias("is_monthly_active"),
        _history("is_active_today").alias("_activity"),
        _history("num_contacts").alias("_contacts"),
        _history("num_messages").alias("_messages"),
    ).filter(F.col("_has_today") == 1)
    out = grouped.withColumns(
        {
            "activity_array": F.array_join(F.col("_activity"), ARRAY_SEPARATOR),
            "contact_array": F.array_join(F.col("_contacts"), ARRAY_SEPARATOR),
            "message_array": F.array_join(F.col("_messages"), ARRAY_SEPARATOR),
            "num_contacts_7d": _sum_first("_contacts", SHORT_SUM_DAYS),
            "num_messages_7d": _sum_first("_messages", SHORT_SUM_DAYS),
            "num_contacts_30d": _sum_first("_contacts", HISTORY_DAYS),
            "num_messages_30d": _sum_first("_messages", HISTORY_DAYS),
            "etl_inserted": ntz(as_of),
        }
    )
    return schemas.conform(out, schemas.FCT_ACTIVE_USERS_CUMULATED)


def cumulated_for_days(daily: DataFrame, as_ofs: list[datetime], hours: int = BUSINESS_UTC_OFFSET_HOURS) -> DataFrame:
    """The cumulated rows each of ``as_ofs`` would have produced, in one pass.

    A day's activity does not depend on when it is read, so one daily table (built
    for the latest ``as_of``) serves every earlier one. Each (agent, account) history
    is ordered by day once; a 31-day range frame collects the window of every day
    (no copy of rows per report day), and the rows of the report days are kept.
    Rows equal :func:`fct_active_users_cumulated` for each ``as_of``.
    """
    days = sorted({local_date(a, hours) for a in as_ofs})
    stamp = {local_date(a, hours): a for a in as_ofs}
    rows = latest_versions(daily, ("user_id", "account_id", "date_id"), ("etl_inserted",))
    rows = rows.withColumn("day", date_from_id(F.col("date_id")))
    rows = rows.filter(F.col("day").between(days[0] - timedelta(days=HISTORY_DAYS - 1), days[-1]))
    rows = rows.withColumn("day_num", F.datediff(F.col("day"), F.lit(EPOCH_DAY)))
    frame = Window.partitionBy("user_id", "account_id").orderBy("day_num").rangeBetween(-(HISTORY_DAYS - 1), 0)
    entries = F.collect_list(F.struct("day_num", "is_active_today", "num_contacts", "num_messages")).over(frame)
    rows = rows.withColumn("_window", entries).filter(F.col("day").isin(*days))

    def values(field: str) -> F.Column:
        by_day = F.map_from_entries(F.transform(F.col("_window"), lambda e: F.struct(e["day_num"], e[field])))
        return F.transform(
            F.sequence(F.lit(0), F.lit(HISTORY_DAYS - 1)), lambda i: F.coalesce(by_day[F.col("day_num") - i], F.lit(0))
        )

    month_start = F.datediff(F.trunc(F.col("day"), "month"), F.lit(EPOCH_DAY))

    def any_active(since: F.Column) -> F.Column:
        hit = F.exists(F.col("_window"), lambda e: (e["day_num"] >= since) & (e["is_active_today"] == 1))
        return hit.cast("int")

    stamps = F.create_map(*[x for d in days for x in (F.lit(d), ntz(stamp[d]))])
    out = rows.withColumns(
        {
            "_activity": values("is_active_today"),
            "_contacts": values("num_contacts"),
            "_messages": values("num_messages"),
            "is_daily_active": F.col("is_active_today"),
            "is_weekly_active": any_active(F.col("day_num") - (WEEK_SPAN_DAYS - 1)),
            "is_monthly_active": any_active(month_start),
            "etl_inserted": stamps[F.col("day")],
        }
    )
    out = out.withColumns(
        {
            "activity_array": F.array_join(F.col("_activity"), ARRAY_SEPARATOR),
            "contact_array": F.array_join(F.col("_contacts"), ARRAY_SEPARATOR),
            "message_array": F.array_join(F.col("_messages"), ARRAY_SEPARATOR),
            "num_contacts_7d": _sum_first("_contacts", SHORT_SUM_DAYS),
            "num_messages_7d": _sum_first("_messages", SHORT_SUM_DAYS),
            "num_contacts_30d": _sum_first("_contacts", HISTORY_DAYS),
            "num_messages_30d": _sum_first("_messages", HISTORY_DAYS),
        }
    )
    return schemas.conform(out, schemas.FCT_ACTIVE_USERS_CUMULATED)


# ---- reference SQL (DuckDB dialect) of daily and cumulated activity, for tests ------
def daily_activity_sql(today: str, as_of: str) -> str:
    from quayside.operators.versions import CURRENT_CONVERSATIONS_SQL, CURRENT_MESSAGES_SQL

    return f"""WITH m AS ({CURRENT_MESSAGES_SQL}), c AS ({CURRENT_CONVERSATIONS_SQL}),
j AS (SELECT m.account_id, m.sender_id, m.message_type, CAST(m.created_at + INTERVAL 7 HOUR AS DATE) AS day,
      c.contact_id, c.account_id AS conv_account_id, c.assignee_id FROM m JOIN c ON m.conversation_id = c.id),
mem AS (SELECT account_id, user_id, CAST(min(created_at) + INTERVAL 7 HOUR AS DATE) + 1 AS first_day FROM account_users
        WHERE account_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL),
sp AS (SELECT user_id, account_id, CAST(unnest(generate_series(first_day, DATE '{today}', INTERVAL 1 DAY)) AS DATE) AS day
       FROM mem WHERE first_day <= DATE '{today}'),
s AS (SELECT sender_id AS user_id, account_id, day, count(*) AS n,
      count(DISTINCT contact_id) FILTER (WHERE message_type = 1) AS nc FROM j WHERE sender_id IS NOT NULL GROUP BY ALL),
r AS (SELECT assignee_id AS user_id, conv_account_id AS account_id, day, count(DISTINCT contact_id) AS nr FROM j
      WHERE message_type = 0 AND assignee_id IS NOT NULL GROUP BY ALL)
SELECT sp.user_id, sp.account_id, CAST(strftime(sp.day, '%Y%m%d') AS INTEGER) AS date_id,
  CAST(strftime(sp.day, '%Y%m') AS INTEGER) AS month_id, CASE WHEN coalesce(s.n, 0) > 0 THEN 1 ELSE 0 END AS is_active_today,
  CAST(coalesce(s.nc, 0) AS INTEGER) AS num_contacts, CAST(coalesce(s.n, 0) AS INTEGER) AS num_messages,
  CAST(coalesce(r.nr, 0) AS INTEGER) AS num_contacts_replied, TIMESTAMP '{as_of}' AS etl_inserted
FROM sp LEFT JOIN s USING (user_id, account_id, day) LEFT JOIN r USING (user_id, account_id, day)"""


def cumulated_activity_sql(today: str, as_of: str) -> str:
    return f"""WITH d AS ({daily_activity_sql(today, as_of)}),
w AS (SELECT *, CAST(DATE '{today}' - CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS INTEGER) AS off FROM d),
k AS (SELECT user_id, account_id FROM d WHERE date_id = CAST(strftime(DATE '{today}', '%Y%m%d') AS INTEGER)),
o AS (SELECT CAST(unnest(range(0, 31)) AS INTEGER) AS off),
g AS (SELECT k.user_id, k.account_id, o.off, coalesce(w.is_active_today, 0) AS a, coalesce(w.num_contacts, 0) AS c,
      coalesce(w.num_messages, 0) AS m FROM k CROSS JOIN o LEFT JOIN w ON w.user_id = k.user_id
      AND w.account_id = k.account_id AND w.off = o.off)
SELECT user_id, account_id, max(a) FILTER (WHERE off = 0) AS is_daily_active,
  max(a) FILTER (WHERE off < 8) AS is_weekly_active,
  coalesce(max(a) FILTER (WHERE DATE '{today}' - off >= date_trunc('month', DATE '{today}')), 0) AS is_monthly_active,
  string_agg(CAST(a AS VARCHAR), ', ' ORDER BY off) AS activity_array,
  string_agg(CAST(c AS VARCHAR), ', ' ORDER BY off) AS contact_array,
  string_agg(CAST(m AS VARCHAR), ', ' ORDER BY off) AS message_array,
  CAST(sum(c) FILTER (WHERE off < 7) AS INTEGER) AS num_contacts_7d, CAST(sum(m) FILTER (WHERE off < 7) AS INTEGER) AS num_messages_7d,
  CAST(sum(c) AS INTEGER) AS num_contacts_30d, CAST(sum(m) AS INTEGER) AS num_messages_30d,
  TIMESTAMP '{as_of}' AS etl_inserted
FROM g GROUP BY user_id, account_id"""


FCT_ACTIVE_USERS_DAILY_SQL = daily_activity_sql("2024-03-31", "2024-03-31 16:00:00")
FCT_ACTIVE_USERS_CUMULATED_SQL = cumulated_activity_sql("2024-03-31", "2024-03-31 16:00:00")
CUBE_ACTIVE_USERS_TODAY_SQL = (
    f"SELECT * EXCLUDE (etl_inserted) FROM ({FCT_ACTIVE_USERS_DAILY_SQL}) WHERE date_id = 20240331"
)
CUBE_ACTIVE_USERS_CUMULATED_SQL = f"SELECT * EXCLUDE (etl_inserted) FROM ({FCT_ACTIVE_USERS_CUMULATED_SQL})"


def _march_backfill_sql() -> str:
    daily = daily_activity_sql("2024-03-31", "2024-03-31 16:00:00")
    return f"""WITH d AS ({daily}),
days AS (SELECT CAST(x AS DATE) AS rd FROM range(DATE '2024-03-01', DATE '2024-04-01', INTERVAL 1 DAY) t(x)),
w AS (SELECT *, CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM d),
k AS (SELECT w.user_id, w.account_id, days.rd FROM w JOIN days ON w.day = days.rd),
o AS (SELECT CAST(unnest(range(0, 31)) AS INTEGER) AS off),
g AS (SELECT k.user_id, k.account_id, k.rd, o.off, coalesce(w.is_active_today, 0) AS a, coalesce(w.num_contacts, 0) AS c,
      coalesce(w.num_messages, 0) AS m FROM k CROSS JOIN o LEFT JOIN w ON w.user_id = k.user_id
      AND w.account_id = k.account_id AND w.day = k.rd - o.off)
SELECT user_id, account_id, max(a) FILTER (WHERE off = 0) AS is_daily_active,
  max(a) FILTER (WHERE off < 8) AS is_weekly_active,
  coalesce(max(a) FILTER (WHERE rd - off >= date_trunc('month', rd)), 0) AS is_monthly_active,
  string_agg(CAST(a AS VARCHAR), ', ' ORDER BY off) AS activity_array,
  string_agg(CAST(c AS VARCHAR), ', ' ORDER BY off) AS contact_array,
  string_agg(CAST(m AS VARCHAR), ', ' ORDER BY off) AS message_array,
  CAST(sum(c) FILTER (WHERE off < 7) AS INTEGER) AS num_contacts_7d, CAST(sum(m) FILTER (WHERE off < 7) AS INTEGER) AS num_messages_7d,
  CAST(sum(c) AS INTEGER) AS num_contacts_30d, CAST(sum(m) AS INTEGER) AS num_messages_30d,
  CAST(rd AS TIMESTAMP) + INTERVAL 16 HOUR AS etl_inserted
FROM g GROUP BY user_id, account_id, rd"""


BACKFILL_MARCH_CUMULATED_SQL = _march_backfill_sql()
