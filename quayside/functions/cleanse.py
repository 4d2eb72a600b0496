"""Table-cleansing expressions: null-like text, lenient numbers, unit rendering, sentinels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.dates import date_id

# Text values that mean "no value".
NULL_LIKE_TEXT = ("null", "NULL", "")
DEFAULT_INT = -999
DEFAULT_FLOAT = -999.0
# Per-type replacements for NULL used by fill_sentinels.
SENTINELS = {
    "integer": -999,
    "double": -999.0,
    "string": "Unknown",
    "boolean": False,
    "timestamp": datetime(1000, 10, 10, 0, 0, 0),
    "date": date(1000, 10, 10),
}
TRUE_TEXTS = ("true", "True")


def clean_text(c: Column) -> Column:
    """Null-like text becomes NULL; anything else loses outer spaces (U+0020 only) and is upper-cased."""
    return F.when(~c.isin(*NULL_LIKE_TEXT), F.upper(F.trim(c)))


def clean_text_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: clean_text(F.col(c)) for c in cols})


def lenient_int(text: Column, default: int = DEFAULT_INT) -> Column:
    """An optional sign and digits, surrounding spaces allowed, as a bigint; otherwise ``default``."""
    trimmed = F.trim(text)
    parsed = F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))
    return F.coalesce(parsed, F.lit(default).cast("bigint"))


def flag(text: Column) -> Column:
    """1 for 'true', 'True' or a number of at least 1; else 0, also for NULL."""
    number = F.trim(text).try_cast("double")
    return F.when(text.isin(*TRUE_TEXTS) | (F.coalesce(number, F.lit(0.0)) >= 1), 1).otherwise(0)


def lenient_float(c: Column, default: float = DEFAULT_FLOAT) -> Column:
    return F.coalesce(c.cast("double"), F.lit(default))


def epoch_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of a UTC time, fraction dropped.

    Casting a ``timestamp_ntz`` to text involves no time zone, unlike ``date_format``.
    """
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)


def iso_date(d: Column) -> Column:
    """'yyyy-MM-dd' of a date, without any time-zone conversion."""
    return d.cast("date").cast("string")


def date_key_or_today(ts: Column, today: date) -> Column:
    """yyyyMMdd of the UTC date, or of ``today`` when the time is NULL."""
    return F.coalesce(date_id(F.to_date(ts)), F.lit(int(today.strftime("%Y%m%d"))))


UNKNOWN_DATE_KEY = 10101010


def date_key_or_unknown(ts: Column) -> Column:
    """yyyyMMdd of the UTC date, or the fixed key for unknown dates when the time is NULL."""
    return F.coalesce(date_id(F.to_date(ts)), F.lit(UNKNOWN_DATE_KEY))


def from_minor_units(df: DataFrame, columns: Sequence[str], per_unit: int = 100_000) -> DataFrame:
    """``columns`` that count fractions of a currency unit, turned into whole units with decimals; NULL stays."""
    return df.withColumns({c: F.col(c).cast("double") / per_unit for c in columns})


def sentinel_for(dtype: T.DataType) -> Column | None:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.lit(SENTINELS["integer"]).cast(dtype)
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.lit(SENTINELS["double"]).cast(dtype)
    if isinstance(dtype, T.StringType):
        return F.lit(SENTINELS["string"])
    if isinstance(dtype, T.BooleanType):
        return F.lit(SENTINELS["boolean"])
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(SENTINELS["timestamp"].strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    if isinstance(dtype, T.TimestampType):
        return F.lit(SENTINELS["timestamp"].strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    if isinstance(dtype, T.DateType):
        return F.lit(SENTINELS["date"])
    return None


def fill_sentinels(df: DataFrame) -> DataFrame:
    """Replace each NULL with its column type's sentinel; other values stay."""
    out = []
    for f in df.schema.fields:
        s = sentinel_for(f.dataType)
        out.append(F.coalesce(F.col(f.name), s).alias(f.name) if s is not None else F.col(f.name))
    return df.select(*out)


# Reference SQL (DuckDB dialect) of the contact cleansing job, for tests. DuckDB upper-cases
# 'ß' to 'ẞ' where Java gives 'SS'; the comparison holds for text without such letters.
_CLEAN = "CASE WHEN {c} IN ('null', 'NULL', '') THEN NULL ELSE upper(trim({c}, ' ')) END AS {c}"
CLEAN_TEXT_COLUMNS_SQL = (
    "SELECT id, " + ", ".join(_CLEAN.format(c=c) for c in ("name", "email", "phone_number", "location", "country_code"))
    + " FROM (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,"
    " etl_inserted DESC) AS _rn FROM contacts) WHERE _rn = 1)"
)

# Reference SQL (DuckDB dialect) of the campaigns' calendar keys, for tests.
CAMPAIGN_DATE_KEYS_SQL = """SELECT id, CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS created_date_id,
  coalesce(CAST(strftime(scheduled_at, '%Y%m%d') AS INTEGER), 10101010) AS scheduled_date_id FROM campaigns"""
