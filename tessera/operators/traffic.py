"""Usage-log report operators.

Input is a DataFrame of raw log lines with at least a ``line`` column (plus ``source_file`` and
``byte_offset`` where the position matters), exactly as a text reader delivers them. Every
operator parses with native expressions from :mod:`tessera.functions.flowlog`; aggregations are
plain ``groupBy`` so Spark combines map-side before the shuffle, which keeps a subscriber holding
a large share of all lines from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import evaluate_once
from tessera.functions import flowlog as fl

_PARTS = "__parts"
_UP = "__up"
_DOWN = "__down"
_OK = "__ok"


def _with_parts(lines: DataFrame) -> DataFrame:
    """Lines with their fields split and byte counters read once per line.

    Adds ``__parts`` (the fields), ``__up`` and ``__down`` (the counters, NULL when not valid) and
    ``__ok`` (the line is well-formed); every check and output column reads these.
    """
    parts = F.col(_PARTS)
    split = evaluate_once(lines, **{_PARTS: fl.fields(F.col("line"))})
    counted = evaluate_once(split, **{_UP: fl.counter(fl.field(parts, 9)), _DOWN: fl.counter(fl.field(parts, 10))})
    ok = (F.size(parts) == fl.FIELD_COUNT) & (fl.field(parts, 2) != "") & F.col(_UP).isNotNull() \
        & F.col(_DOWN).isNotNull()
    return counted.withColumn(_OK, F.coalesce(ok, F.lit(False)))


def usage_records(lines: DataFrame) -> DataFrame:
    """One row per well-formed line: subscriber, up, down, total. Malformed lines are dropped."""
    parts = F.col(_PARTS)
    return (
        _with_parts(lines)
        .where(F.col(_OK))
        .select(
            fl.field(parts, 2).alias("subscriber"),
            F.col(_UP).alias("up"),
            F.col(_DOWN).alias("down"),
            (F.col(_UP) + F.col(_DOWN)).alias("total"),
        )
    )


def timed_records(lines: DataFrame) -> DataFrame:
    """Subscriber, time (``ms``, epoch milliseconds) and ``bytes`` of every well-formed line with a time."""
    parts = F.col(_PARTS)
    return (
        _with_parts(lines)
        .where(F.col(_OK))
        .select(fl.field(parts, 2).alias("subscriber"), fl.epoch_ms(parts).alias("ms"),
                (F.col(_UP) + F.col(_DOWN)).alias("bytes"))
        .where(F.col("ms") < fl.TIME_LIMIT_MS)
    )


def classified(lines: DataFrame) -> DataFrame:
    """Every line parsed once: ``ok``, the report columns for good lines, and the position and
    raw text of bad lines (good lines do not carry their text)."""
    parts = F.col(_PARTS)
    ok = F.col(_OK)
    return _with_parts(lines).select(
        ok.alias("ok"),
        F.when(ok, fl.field(parts, 2)).alias("subscriber"),
        F.col(_UP).alias("up"),
        F.col(_DOWN).alias("down"),
        F.when(ok, F.col(_UP) + F.col(_DOWN)).alias("total"),
        F.when(~ok, F.col("source_file")).alias("source_file"),
        F.when(~ok, F.col("byte_offset")).alias("byte_offset"),
        F.when(~ok, F.col("line")).alias("line"),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every line the report cannot parse, with its file and byte position, line unchanged."""
    return (
        _with_parts(lines)
        .where(~F.col(_OK))
        .select("source_file", "byte_offset", "line")
    )


def parse_log_with_rejects(lines: DataFrame) -> DataFrame:
    """All lines parsed once: ``valid``, the eleven typed fields for well-formed lines, and the raw
    text of malformed ones, each with its file position. Writing it partitioned by ``valid`` puts
    the typed table and the quarantine in separate folders in a single pass over the log."""
    parts = F.col(_PARTS)
    ok = F.col(_OK)
    typed = [F.when(ok, c).alias(name) for name, c in zip(fl.FIELD_NAMES, fl.typed_fields(parts))]
    return _with_parts(lines).select(
        "source_file", "byte_offset", *typed, F.when(~ok, F.col("line")).alias("line"), ok.alias("valid"))


def report(lines: DataFrame, descending: bool = True) -> DataFrame:
    """The usage report: every well-formed line, largest total first.

    Ties are broken by subscriber (code-point order) and then up, which makes the order total.
    Spark range-partitions the sort, so no single task sees all rows.
    """
    total = F.col("total").desc() if descending else F.col("total").asc()
    return usage_records(lines).orderBy(total, F.col("subscriber").asc(), F.col("up").asc())


def totals(lines: DataFrame) -> DataFrame:
    """Per-subscriber sums of up and down bytes, their total and the number of lines."""
    return (
        usage_records(lines)
        .groupBy("subscriber")
        .agg(F.sum("up").alias("up"), F.sum("down").alias("down"), F.count(F.lit(1)).alias("lines"))
        .select("subscriber", "up", "down", (F.col("up") + F.col("down")).alias("total"), "lines")
    )


def daily_totals(lines: DataFrame) -> DataFrame:
    """Per UTC day of the record's own time and subscriber: up, down, total and line count.

    Late lines count on their event day, not the day of the file they arrived in.
    """
    parts = F.col(_PARTS)
    return (
        _with_parts(lines)
        .where(F.col(_OK))
        .select(
            fl.utc_day_of_millis(fl.epoch_ms(parts)).alias("day"),
            fl.field(parts, 2).alias("subscriber"),
            F.col(_UP).alias("up"),
            F.col(_DOWN).alias("down"),
        )
        .groupBy("day", "subscriber")
        .agg(F.sum("up").alias("up"), F.sum("down").alias("down"), F.count(F.lit(1)).alias("lines"))
        .select("day", "subscriber", "up", "down", (F.col("up") + F.col("down")).alias("total"), "lines")
    )


def category_usage(lines: DataFrame) -> DataFrame:
    """Bytes and lines per content category (field 6, empty text as its own group) and UTC day."""
    parts = F.col(_PARTS)
    return (
        _with_parts(lines)
        .where(F.col(_OK))
        .select(
            fl.utc_day_of_millis(fl.epoch_ms(parts)).alias("day"),
            fl.field(parts, 6).alias("category"),
            F.col(_UP).alias("up"),
            F.col(_DOWN).alias("down"),
        )
        .groupBy("day", "category")
        .agg(F.sum("up").alias("up"), F.sum("down").alias("down"), F.count(F.lit(1)).alias("lines"))
        .select("day", "category", "up", "down", (F.col("up") + F.col("down")).alias("total"), "lines")
    )


def hourly_peaks(lines: DataFrame) -> DataFrame:
    """Per UTC day and subscriber, the hour of the day with the most bytes (earliest hour on ties).

    Two aggregations: bytes per (day, hour, subscriber), then the greatest (total, -hour) per
    (day, subscriber) as a struct maximum, both combined inside each task before shuffling.
    """
    parts = F.col(_PARTS)
    millis = fl.epoch_ms(parts)
    hourly = (
        _with_parts(lines)
        .where(F.col(_OK) & millis.isNotNull())
        .select(
            fl.utc_day_of_millis(millis).alias("day"),
            F.pmod(F.floor(millis / F.lit(3_600_000)), F.lit(24)).cast("int").alias("hour"),
            fl.field(parts, 2).alias("subscriber"),
            (F.col(_UP) + F.col(_DOWN)).alias("bytes"),
        )
        .groupBy("day", "subscriber", "hour")
        .agg(F.sum("bytes").alias("total"))
    )
    best = hourly.groupBy("day", "subscriber").agg(
        F.max(F.struct(F.col("total"), (-F.col("hour")).alias("neg_hour"))).alias("__best"))
    return best.select("day", "subscriber", (-F.col("__best.neg_hour")).alias("hour"),
                       F.col("__best.total").alias("total"))


def top_subscribers(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k subscribers with the largest total bytes, ranked 1..k (ties by subscriber).

    ``orderBy().limit(k)`` plans as a take-ordered step: each task keeps its own top k and only
    those reach the final merge, so the ranking never gathers the full totals table.
    """
    top = totals(lines).orderBy(F.col("total").desc(), F.col("subscriber").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("subscriber").asc()))
    return top.select(rank.cast("int").alias("rank"), "subscriber", "total")


def with_route(records: DataFrame, modulus: int = 6) -> DataFrame:
    """Add ``route``: the subscriber read as a decimal number modulo ``modulus``; 0 if not digits.

    The remainder is taken on the decimal text, so subscriber numbers of any length route exactly.
    """
    sub = F.col("subscriber")
    as_number = F.when(sub.rlike(r"^[0-9]+\z"), sub.try_cast("decimal(38,0)"))
    route = F.when(as_number.isNotNull(), F.pmod(as_number, F.lit(modulus)).cast("int")).otherwise(F.lit(0))
    # Texts longer than 38 digits do not fit a decimal: fold them digit-wise.
    long_digits = sub.rlike(r"^[0-9]{39,}\z")
    folded = F.aggregate(
        F.split(sub, ""), F.lit(0).cast("long"),
        lambda acc, d: F.pmod(acc * 10 + d.cast("long"), F.lit(modulus)),
    ).cast("int")
    return records.withColumn("route", F.when(long_digits, folded).otherwise(route))


def status_counts(lines: DataFrame, known=("200", "206")) -> DataFrame:
    """Lines per status label: a known status text passes through, anything else is ``Error``."""
    parts = F.col(_PARTS)
    status = fl.field(parts, 11)
    label = F.when(status.isin(*known), status).otherwise(F.lit("Error"))
    return (
        _with_parts(lines)
        .where(F.col(_OK))
        .groupBy(label.alias("status_label"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def line_count(lines: DataFrame) -> DataFrame:
    """Number of input lines, counting empty and malformed ones, and whether there are any."""
    return lines.agg(F.count(F.lit(1)).alias("lines")).select("lines", (F.col("lines") > 0).alias("non_empty"))
