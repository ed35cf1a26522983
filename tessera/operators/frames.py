"""Table reshaping: choose, rename, sort, first and last rows, transpose.

First-n and last-n reads keep the sort and the limit adjacent, so Spark plans a take-ordered
step (each task keeps its own n best rows) instead of sorting the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rename_all(df: DataFrame, names) -> DataFrame:
    """Rename every column by position."""
    names = list(names)
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def head(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in ``order``."""
    return df.orderBy(*order).limit(n)


def tail(df: DataFrame, n: int, order: list[Column], reverse: list[Column]) -> DataFrame:
    """The last ``n`` rows in ``order``, returned in that order (reverse, limit, sort again)."""
    return df.orderBy(*reverse).limit(n).orderBy(*order)


def top_with_position(df: DataFrame, n: int, order: list[Column], columns) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``position`` 1..n in front of ``columns``."""
    top = df.orderBy(*order).limit(n)
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(position.alias("position"), *columns)


def transpose_summary(summary: DataFrame, label: str, stats) -> DataFrame:
    """Turn a per-label summary (one row per label) around: one row per statistic, one column per label.

    The summary is already aggregated, so its row count is the number of labels; the pivot gathers
    those few distinct labels to lay out the columns.
    """
    pieces = []
    for s in stats:
        pieces += [f"'{s}'", f"CAST(`{s}` AS DOUBLE)"]
    long = summary.selectExpr(f"`{label}`", f"stack({len(stats)}, {', '.join(pieces)}) as (statistic, value)")
    return long.groupBy("statistic").pivot(label).agg(F.first("value")).orderBy("statistic")
