"""Column expressions for the tab-separated mobile usage log.

A log line holds eleven tab-separated fields:

====  ==============  =========================================
  1   epoch_ms        epoch milliseconds, followed by one space
  2   subscriber      subscriber number, kept as exact text
  3   access_point    hardware address and network name
  4   ip
  5   host            may be empty
  6   category        may be empty
  7   up_packets
  8   down_packets
  9   up              bytes sent (third field from the end)
 10   down            bytes received (second field from the end)
 11   status          HTTP status
====  ==============  =========================================

A line is *well-formed* when, after trailing tabs and carriage returns are removed, it splits
into exactly eleven fields, the subscriber is non-empty and the two byte counters are plain
ASCII digits with a value below 2^62. Everything here is a native Spark expression, so the
parse runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_COUNT = 11
COUNTER_LIMIT = 1 << 62

#: Times from the year 10000 on, in epoch milliseconds, are not accepted.
TIME_LIMIT_MS = 253_402_300_800_000

# Names of the eleven fields, in line order.
FIELD_NAMES = (
    "epoch_ms", "subscriber", "access_point", "ip", "host", "category",
    "up_packets", "down_packets", "up", "down", "status",
)


def strip_line_end(line: Column) -> Column:
    """Remove trailing tab and carriage-return characters (a reader may leave both)."""
    return F.rtrim(line, F.lit("\t\r"))


def fields(line: Column) -> Column:
    """Split a line into its fields, keeping empty fields (limit -1)."""
    return F.split(strip_line_end(line), "\t", -1)


def field(parts: Column, position: int) -> Column:
    """Field at a 1-based position; NULL past the end (``get`` never raises)."""
    return F.get(parts, position - 1)


def _digits(text: Column) -> Column:
    """The number written as plain ASCII digits; NULL for any other text or a 64-bit overflow."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def counter(text: Column) -> Column:
    """A byte counter: ASCII digits with a value below 2^62, else NULL."""
    value = _digits(text)
    return F.when(value < F.lit(COUNTER_LIMIT), value)


def epoch_ms(parts: Column) -> Column:
    """Field 1 without surrounding spaces, as epoch milliseconds; NULL unless all digits."""
    return _digits(F.trim(field(parts, 1)))


def utc_day_of_millis(millis: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value, independent of the session time zone.

    NULL where the value lies beyond every date.
    """
    return F.date_from_unix_date(F.call_function("div", millis, F.lit(86_400_000)).try_cast("int"))


def empty_as_null(text: Column) -> Column:
    return F.when(text != "", text)


def typed_fields(parts: Column) -> list[Column]:
    """All eleven fields typed: numbers are NULL unless plain digits in range."""
    return [
        epoch_ms(parts).alias("epoch_ms"),
        field(parts, 2).alias("subscriber"),
        field(parts, 3).alias("access_point"),
        field(parts, 4).alias("ip"),
        empty_as_null(field(parts, 5)).alias("host"),
        empty_as_null(field(parts, 6)).alias("category"),
        _digits(field(parts, 7)).alias("up_packets"),
        _digits(field(parts, 8)).alias("down_packets"),
        counter(field(parts, 9)).alias("up"),
        counter(field(parts, 10)).alias("down"),
        _digits(field(parts, 11)).try_cast("int").alias("status"),
    ]
