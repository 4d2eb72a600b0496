"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "accounts", "users", "account_users", "inboxes", "channel_whatsapp", "contacts", "campaigns",
    "support_conversations", "conversation_changes", "messages", "attachments", "template_prices", "error_codes",
)


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(r: tuple) -> tuple:
    return tuple((x is None, str(type(x)), round(x, 4) if isinstance(x, float) else (x if x is not None else 0)) for x in r)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _same_row(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)):
            if not math.isclose(x, float(y), rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif isinstance(y, float) and isinstance(x, int):
            if not math.isclose(float(x), y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_df, base: str, sql: str) -> None:
    cols, expected = duckdb_rows(base, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalised(spark_df.collect())
    want = normalised(expected)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    diffs = [(g, w) for g, w in zip(got, want) if not _same_row(g, w)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
