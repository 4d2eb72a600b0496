"""Reports on the log of conversation states: workload, backlog and resolutions.

A log row gives a conversation's status and agent from ``created_at`` until the
conversation's next row. Counts at day ends come from running sums: a state adds one on the
first day whose end it reaches and takes it back on the first day whose end it doesn't, so
no row is made for each conversation and day. Only groups and days that have a result are
spread over the days between two changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.functions.dates import BUSINESS_UTC_OFFSET_HOURS, local_day, month_id, seconds_between, shift_hours
from quayside.operators.joins import day_spine

OPEN, RESOLVED = 0, 1


def _in_order() -> WindowSpec:
    return Window.partitionBy("conversation_id").orderBy("created_at", "id")


def states(changes: DataFrame) -> DataFrame:
    """The log without copies of rows, each row with ``until``: when the conversation's next state begins.

    Copies stand next to each other in a conversation's order, so dropping them needs no
    shuffle of its own.
    """
    rows = changes.withColumn("_copy", F.lag("id").over(_in_order()).eqNullSafe(F.col("id"))).filter(~F.col("_copy"))
    return rows.drop("_copy").withColumn("until", F.lead("created_at").over(_in_order()))


def _day_span(first: date, last: date, hours: int) -> dict[str, Column]:
    """The first day whose end a state reaches, and the first whose end it doesn't, within the report's days."""
    begins, ends = local_day(F.col("created_at"), hours), local_day(F.col("until"), hours)
    return {
        "_from": F.greatest(begins, F.lit(first)),
        "_to": F.coalesce(F.least(ends, F.date_add(F.lit(last), 1)), F.date_add(F.lit(last), 1)),
    }


def counts_at_day_ends(spans: DataFrame, keys: Sequence[str], counts: dict[str, Column], last: date) -> DataFrame:
    """Per ``keys`` and day, how many spans ``_from <= day < _to`` hold each condition of ``counts``.

    Days on which the first of the counts is zero are left out.
    """
    spans = spans.filter("_from < _to").select(*keys, "_from", "_to", *[F.when(c, 1).otherwise(0).alias(n) for n, c in counts.items()])
    steps = spans.select(*keys, F.explode(F.array(
        F.struct(F.col("_from").alias("day"), *counts),
        F.struct(F.col("_to").alias("day"), *[(-F.col(n)).alias(n) for n in counts]),
    )).alias("_s")).groupBy(*keys, F.col("_s.day").alias("day")).agg(*[F.sum(f"_s.{n}").alias(n) for n in counts])
    by_day = Window.partitionBy(*keys).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = steps.withColumn("_next", F.lead("day").over(by_day)).withColumns({n: F.sum(n).over(so_far) for n in counts})
    levels = levels.filter(F.col(next(iter(counts))) > 0).withColumnRenamed("day", "_day")
    end = F.coalesce(F.date_sub("_next", 1), F.lit(last))
    return day_spine(levels, F.col("_day"), end, "day").select(*keys, "day", *counts)


def agent_workload_balance(changes: DataFrame, first: date, last: date, hours: int = BUSINESS_UTC_OFFSET_HOURS) -> DataFrame:
    """Per account, business day and agent: open conversations at the day's end, beside the account's extremes."""
    held = states(changes).filter((F.col("status") == OPEN) & F.col("assignee_id").isNotNull())
    held = held.withColumns(_day_span(first, last, hours)).withColumnRenamed("assignee_id", "agent_id")
    load = counts_at_day_ends(held, ["account_id", "agent_id"], {"num_open": F.lit(True)}, last)
    team = Window.partitionBy("account_id", "day")
    busiest, least = F.max("num_open").over(team), F.min("num_open").over(team)
    return load.select("account_id", "day", "agent_id", "num_open", busiest.alias("busiest_open"),
                       least.alias("least_busy_open"), (busiest - least).alias("spread"))


def inbox_backlog_daily(changes: DataFrame, first: date, last: date, hours: int = BUSINESS_UTC_OFFSET_HOURS) -> DataFrame:
    """Per inbox and business day: open conversations at the day's end, those without an agent, and the longest wait.

    A conversation waits from the start of the unbroken run of states that are open and
    without an agent. For each inbox, waits over the same days are reduced to the earliest
    before they are spread over their days.
    """
    waits = (F.col("status") == OPEN) & F.col("assignee_id").isNull()
    rows = states(changes).withColumn("_waits", F.coalesce(waits, F.lit(False)))
    rows = rows.withColumn("_starts", F.col("_waits") & ~F.coalesce(F.lag("_waits").over(_in_order()), F.lit(False)))
    since = F.last(F.when(F.col("_starts"), F.col("created_at")), ignorenulls=True)
    rows = rows.withColumn("_since", since.over(_in_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    held = rows.filter(F.col("status") == OPEN).withColumns(_day_span(first, last, hours)).filter("_from < _to")
    backlog = counts_at_day_ends(held, ["inbox_id"], {"num_open": F.lit(True), "num_waiting": F.col("_waits")}, last)
    oldest = held.filter("_waits").groupBy("inbox_id", "_from", "_to").agg(F.min("_since").alias("_since"))
    oldest = day_spine(oldest, F.col("_from"), F.date_sub("_to", 1), "day").groupBy("inbox_id", "day").agg(F.min("_since").alias("_since"))
    day_end = shift_hours(F.date_add("day", 1).cast("timestamp_ntz"), -hours)
    return backlog.join(oldest, ["inbox_id", "day"], "left").select(
        "inbox_id", "day", "num_open", "num_waiting", seconds_between(F.col("_since"), day_end).alias("longest_wait_seconds")
    )


def conversation_resolution_report(changes: DataFrame, hours: int = BUSINESS_UTC_OFFSET_HOURS) -> DataFrame:
    """Per inbox and business month: conversations resolved and reopened, and the mean hours to a first resolution.

    Only a change of status counts; a conversation may be resolved and reopened many times.
    """
    before = F.lag("status").over(_in_order())
    rows = states(changes).withColumns({
        "_resolved": (F.col("status") == RESOLVED) & ~before.eqNullSafe(F.lit(RESOLVED)),
        "_reopened": (F.col("status") != RESOLVED) & before.eqNullSafe(F.lit(RESOLVED)),
    })
    so_far = _in_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"_began": F.first("created_at").over(so_far), "_nth": F.count_if("_resolved").over(so_far)})
    hours_taken = seconds_between(F.col("_began"), F.col("created_at")) / 3600
    return (
        rows.filter("_resolved OR _reopened")
        .groupBy("inbox_id", month_id(local_day(F.col("created_at"), hours)).alias("month_id"))
        .agg(
            F.count_if("_resolved").alias("num_resolutions"),
            F.count_if("_reopened").alias("num_reopenings"),
            F.avg(F.when(F.col("_resolved") & (F.col("_nth") == 1), hours_taken)).alias("avg_hours_to_resolve"),
        )
    )


# ---- reference SQL (DuckDB dialect), for tests: every conversation on every day --------
_DAY_STATES_SQL = """WITH l AS (SELECT DISTINCT id, account_id, inbox_id, conversation_id, status, assignee_id, created_at FROM conversation_changes),
d AS (SELECT CAST(t AS DATE) AS day, t + INTERVAL 17 HOUR AS day_end
      FROM generate_series(TIMESTAMP '2023-12-12', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) g(t)),
r AS (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY created_at, id) AS n,
        coalesce(status = 0 AND assignee_id IS NULL, false) AS waits FROM l),
w AS (SELECT *, max(CASE WHEN NOT waits THEN n ELSE 0 END) OVER (PARTITION BY conversation_id ORDER BY n) AS broken FROM r),
v AS (SELECT *, min(CASE WHEN waits THEN created_at END) OVER (PARTITION BY conversation_id, broken) AS since FROM w),
s AS (SELECT d.day, d.day_end, v.*, row_number() OVER (PARTITION BY d.day, conversation_id ORDER BY created_at DESC, id DESC) AS k
      FROM d JOIN v ON v.created_at < d.day_end)"""
AGENT_WORKLOAD_BALANCE_SQL = f"""{_DAY_STATES_SQL},
a AS (SELECT account_id, day, assignee_id AS agent_id, count(*) AS num_open FROM s
      WHERE k = 1 AND status = 0 AND assignee_id IS NOT NULL GROUP BY ALL)
SELECT *, max(num_open) OVER t AS busiest_open, min(num_open) OVER t AS least_busy_open,
  max(num_open) OVER t - min(num_open) OVER t AS spread FROM a WINDOW t AS (PARTITION BY account_id, day)"""
INBOX_BACKLOG_DAILY_SQL = f"""{_DAY_STATES_SQL}
SELECT inbox_id, day, count(*) AS num_open, count(*) FILTER (WHERE waits) AS num_waiting,
  max(epoch_us(day_end) - epoch_us(since)) FILTER (WHERE waits) / 1e6 AS longest_wait_seconds
FROM s WHERE k = 1 AND status = 0 GROUP BY ALL"""
CONVERSATION_RESOLUTION_SQL = """WITH l AS (SELECT DISTINCT id, inbox_id, conversation_id, status, created_at FROM conversation_changes),
p AS (SELECT *, lag(status) OVER w AS before, min(created_at) OVER (PARTITION BY conversation_id) AS began
      FROM l WINDOW w AS (PARTITION BY conversation_id ORDER BY created_at, id)),
e AS (SELECT *, status = 1 AND before IS DISTINCT FROM 1 AS resolved, status <> 1 AND before IS NOT DISTINCT FROM 1 AS reopened FROM p),
f AS (SELECT *, row_number() OVER (PARTITION BY conversation_id, resolved ORDER BY created_at, id) AS nth FROM e)
SELECT inbox_id, CAST(strftime(created_at + INTERVAL 7 HOUR, '%Y%m') AS INTEGER) AS month_id,
  count(*) FILTER (WHERE resolved) AS num_resolutions, count(*) FILTER (WHERE reopened) AS num_reopenings,
  avg((epoch_us(created_at) - epoch_us(began)) / 3.6e9) FILTER (WHERE resolved AND nth = 1) AS avg_hours_to_resolve
FROM f WHERE resolved OR reopened GROUP BY ALL"""
