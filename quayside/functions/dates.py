"""Day boundaries, integer date keys and calendar parts.

Timestamps are ``timestamp_ntz`` holding UTC. The business day is UTC+7; every
helper takes the shift as an argument and uses only zone-free arithmetic, so the
results never depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_UTC_OFFSET_HOURS = 7
EPOCH_DAY = date(1970, 1, 1)


def ntz(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def shift_hours(ts: Column, hours: int) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(hours))


def local_day(ts: Column, hours: int = BUSINESS_UTC_OFFSET_HOURS) -> Column:
    """Calendar date of a UTC time shifted by ``hours``."""
    return F.to_date(shift_hours(ts, hours)) if hours else F.to_date(ts)


def local_date(value: datetime, hours: int = BUSINESS_UTC_OFFSET_HOURS) -> date:
    return (value + timedelta(hours=hours)).date()


def date_id(d: Column) -> Column:
    """yyyyMMdd as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_id(d: Column) -> Column:
    """yyyyMM as an integer."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_key(d: Column) -> Column:
    """yyyyMM as text, used to name month partitions."""
    return month_id(d).cast("string")


def date_from_id(did: Column) -> Column:
    return F.make_date((did / 10000).cast("int"), ((did / 100).cast("int") % 100), did % 100)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a UTC ``timestamp_ntz``, fraction dropped."""
    days = F.datediff(F.to_date(ts), F.lit(EPOCH_DAY)).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts)).cast("long")


def iso_week_start(d: Column) -> Column:
    """Monday of the ISO week containing ``d``."""
    return F.date_sub(d, F.weekday(d))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a UTC ``timestamp_ntz``."""
    days = F.datediff(F.to_date(ts), F.lit(EPOCH_DAY)).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)
    hours = F.hour(ts).cast("long")
    minutes = F.minute(ts).cast("long")
    return days * 86_400_000_000 + hours * 3_600_000_000 + minutes * 60_000_000 + (seconds * 1_000_000).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, fractions kept."""
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / 1_000_000
