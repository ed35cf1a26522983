"""Missing-value handling and relabelling: NaN as NULL, drop, fill, reindex, ranges of labels.

Spark's ``avg`` and ``sum`` count NaN as a value, so every operator that *skips* missing values
first turns NaN into NULL with :func:`nan_as_null`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def nan_as_null(col: Column | str) -> Column:
    """NULL where the value is NaN, the value otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(col: Column | str) -> Column:
    """True for NULL or NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | F.isnan(c)


def fractional_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def nans_as_nulls(df: DataFrame, columns=None) -> DataFrame:
    """Replace NaN by NULL in the given (default: all floating) columns, keeping column order."""
    columns = set(columns or fractional_columns(df))
    return df.select(*[nan_as_null(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def rows_with_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is missing (NULL or NaN), unchanged."""
    return df.where(is_missing(column))


def drop_missing(df: DataFrame, columns=None) -> DataFrame:
    """Drop rows with a missing value (NULL, or NaN in floating columns) in any given column."""
    columns = list(columns or df.columns)
    floating = set(fractional_columns(df))
    keep = F.lit(True)
    for c in columns:
        keep = keep & (~is_missing(c) if c in floating else F.col(c).isNotNull())
    return df.where(keep)


def fill_missing(df: DataFrame, value: float, columns=None) -> DataFrame:
    """Replace missing values (NULL or NaN) in the given (default: floating) columns by ``value``."""
    columns = set(columns or fractional_columns(df))
    return df.select(*[
        F.when(is_missing(c), F.lit(float(value))).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in df.columns
    ])


def assign_range(df: DataFrame, label: str, lo, hi, target: str, value) -> DataFrame:
    """New column ``target`` = ``value`` where ``lo <= label <= hi`` (both ends), NULL elsewhere."""
    return df.withColumn(target, F.when(F.col(label).between(lo, hi), F.lit(value)))


def yyyymmdd_to_date(col: Column | str) -> Column:
    """A ``yyyyMMdd`` number or text as a calendar date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c.cast("string"), "yyyyMMdd")


def date_to_yyyymmdd(col: Column) -> Column:
    return F.date_format(col, "yyyyMMdd").cast("bigint")


def day_labels(start: str, end: str) -> Column:
    """Array of ``yyyyMMdd`` numbers from ``start`` to ``end`` inclusive (a calendar)."""
    days = F.sequence(F.to_date(F.lit(start), "yyyyMMdd"), F.to_date(F.lit(end), "yyyyMMdd"),
                      F.expr("INTERVAL 1 DAY"))
    return F.transform(days, lambda d: F.date_format(d, "yyyyMMdd").cast("bigint"))


def reindex(df: DataFrame, key: str, label: str, labels: Column, within: tuple | None = None) -> DataFrame:
    """Every key paired with every label of ``labels``; rows of ``df`` fill in where present.

    The label array is generated per key (an ``explode``, not a join), and ``df`` joins back on
    (key, label). Rows repeated for one (key, label) are collapsed to one. Labels outside the
    calendar are dropped. ``within`` gives the smallest and largest label, which lets the scan
    skip the rows outside.
    """
    frame = df.select(key).distinct().select(key, F.explode(labels).alias(label))
    values = (df.where(F.col(label).between(*within)) if within else df).dropDuplicates([key, label])
    return frame.join(values, [key, label], "left")


def date_runs(df: DataFrame, key: str, start_label: str, periods: int, out: str = "day") -> DataFrame:
    """For each key, ``periods`` consecutive dates from its smallest ``yyyyMMdd`` label."""
    first = df.groupBy(key).agg(F.min(start_label).alias("__start"))
    start = yyyymmdd_to_date("__start")
    return first.select(key, F.explode(F.sequence(start, F.date_add(start, periods - 1))).alias(out))
