"""Date and time expressions evaluated in UTC whatever the session time zone.

All of them work from ``unix_micros`` (time-zone free) with integer arithmetic, so a job gives
the same days and stamps on any cluster setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def _floor_div(x: Column, d: int) -> Column:
    """Integer division rounding toward minus infinity."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("bigint")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, rounded down."""
    return _floor_div(F.unix_micros(ts), MICROS_PER_SECOND)


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01T00:00:00Z, rounded down."""
    return _floor_div(F.unix_micros(ts), 1000)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(_floor_div(epoch_seconds(ts), SECONDS_PER_DAY).cast("int"))


def clock_text(seconds: Column) -> Column:
    """``HH:MM:SS`` for a number of seconds, wrapping at 24 hours (non-negative remainder)."""
    s = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    return F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"), (F.pmod(s, F.lit(3600)) / 60).cast("int"),
                           F.pmod(s, F.lit(60)).cast("int"))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, rounded toward minus infinity."""
    return _floor_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_SECOND)


def stamp_yyyymmdd(ts: Column) -> Column:
    """UTC date as ``yyyyMMdd`` text."""
    return F.date_format(utc_date(ts), "yyyyMMdd")


def stamp_yyyymmddhhmmss(ts: Column) -> Column:
    """UTC time as ``yyyyMMddHHmmss`` text."""
    s = F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY))
    hms = F.format_string("%02d%02d%02d", (s / 3600).cast("int"), (F.pmod(s, F.lit(3600)) / 60).cast("int"),
                          F.pmod(s, F.lit(60)).cast("int"))
    return F.concat(stamp_yyyymmdd(ts), hms)


def days_ago_stamp(ts: Column, n: int) -> Column:
    """The UTC date ``n`` days before the timestamp's date, as ``yyyyMMdd`` + ``000000``."""
    return F.concat(F.date_format(F.date_sub(utc_date(ts), n), "yyyyMMdd"), F.lit("000000"))
