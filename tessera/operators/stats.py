"""Grouped and whole-table statistics: sums, means, describe, quartiles, demeaning.

All statistics skip missing values (NULL and NaN). Whole-table summaries are computed in one
aggregation pass over all requested columns and then turned into one row per column with
``stack``, so the table is scanned once however many columns are summarised.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.cleaning import nan_as_null


def group_sums(df: DataFrame, keys, columns, empty_value: float | None = 0.0) -> DataFrame:
    """Per group, the sum of each column's non-missing values (``empty_value`` when none)."""
    aggs = []
    for c in columns:
        total = F.sum(nan_as_null(c))
        aggs.append((F.coalesce(total, F.lit(empty_value)) if empty_value is not None else total).alias(c))
    return df.groupBy(*keys).agg(*aggs)


def group_means(df: DataFrame, keys, columns) -> DataFrame:
    """Per group, the mean of each column's non-missing values (NULL when none)."""
    return df.groupBy(*keys).agg(*[F.avg(nan_as_null(c)).alias(c) for c in columns])


def column_means(df: DataFrame, columns) -> DataFrame:
    """One row: the mean of each column's non-missing values."""
    return df.agg(*[F.avg(nan_as_null(c)).alias(c) for c in columns])


def group_max(df: DataFrame, key: str, column: str, out: str) -> DataFrame:
    return df.groupBy(key).agg(F.max(column).alias(out))


def _unpivot(wide: DataFrame, columns, stats) -> DataFrame:
    """Turn one wide row of ``<stat>__<column>`` cells into one row per column."""
    pieces = []
    for c in columns:
        pieces.append(f"'{c}'")
        pieces.extend(f"`{s}__{c}`" for s in stats)
    expr = f"stack({len(columns)}, {', '.join(pieces)}) as (metric, {', '.join(stats)})"
    return wide.selectExpr(expr)


def describe(df: DataFrame, columns) -> DataFrame:
    """Per column: count, mean, sample standard deviation, min and max as typed numbers."""
    aggs = []
    for c in columns:
        v = nan_as_null(c)
        aggs += [
            F.count(v).alias(f"count__{c}"),
            F.avg(v).alias(f"mean__{c}"),
            F.stddev_samp(v).alias(f"stddev__{c}"),
            F.min(v).alias(f"min__{c}"),
            F.max(v).alias(f"max__{c}"),
        ]
    out = _unpivot(df.agg(*aggs), columns, ["count", "mean", "stddev", "min", "max"])
    # stddev_samp of a single value is NaN in Spark; the summary reports NULL below two values.
    return out.withColumn("stddev", F.when(F.col("count") >= 2, F.col("stddev")))


def approx_quartiles(df: DataFrame, columns, accuracy: int = 10_000) -> DataFrame:
    """Per column: exact count and approximate p25, p50, p75.

    ``percentile_approx`` keeps a mergeable sketch per task; each reported value is an input value
    whose rank is within ``n / accuracy`` of the requested one.
    """
    aggs = []
    for c in columns:
        v = nan_as_null(c)
        q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
        aggs += [F.count(v).alias(f"count__{c}"), q.alias(f"q__{c}")]
    wide = df.agg(*aggs)
    cols = []
    for c in columns:
        cols += [F.col(f"count__{c}"), *(F.col(f"q__{c}")[i].alias(f"p{p}__{c}") for i, p in enumerate((25, 50, 75)))]
    return _unpivot(wide.select(*cols), columns, ["count", "p25", "p50", "p75"])


def exact_quantiles(df: DataFrame, columns, probabilities=(0.25, 0.5, 0.75), bracket_rows: int = 200_000,
                    grid: int = 1000, accuracy: int = 10_000) -> DataFrame:
    """Exact interpolated quantiles per column, without gathering a column in one task.

    For probability q over n values, position h = (n - 1) q (from 0) is interpolated between the
    values at ranks floor(h) and ceil(h). Every such rank has a bracket, an open interval of values
    that holds it. In each round

    1. one pass looks at the values inside each bracket. At most ``bracket_rows`` of them are counted
       by value, which gives the rank's value at once; of more, a sketch of fixed size gives two values
       that probably lie on either side of the rank;
    2. one pass counts the values below, at and between those two. The counts tell where the rank
       lies, so a poor sketch costs another round but never a wrong result.

    A round shrinks a bracket by a factor of about ``grid / 3``. Both passes are plain aggregates over
    the original columns; what reaches the caller is a few numbers per rank.
    Returns (metric, probability, value) for columns with values.
    """
    values = df.select(*[nan_as_null(c).cast("double").alias(f"v{k}") for k, c in enumerate(columns)])
    sizes = values.agg(*[F.count(v) for v in values.columns]).first()
    ends = lambda n, q: {math.floor((n - 1) * q), math.ceil((n - 1) * q)}
    # For each (column, rank): the bracket's ends, the values up to its lower end, the values inside.
    brackets = {(k, rank): (None, None, 0, n) for k, n in enumerate(sizes) if n for q in probabilities for rank in ends(n, q)}
    found = {}

    def inside(k: int, lo: float | None, hi: float | None) -> Column:
        v = F.col(f"v{k}")
        return (F.lit(True) if lo is None else v > lo) & (F.lit(True) if hi is None else v < hi)

    while brackets:
        held = values.select(*[F.when(inside(k, lo, hi), F.col(f"v{k}")).alias(f"b{i}") for i, ((k, _), (lo, hi, _, _)) in enumerate(brackets.items())])
        looks = []
        for i, ((_, rank), (_, _, below, n)) in enumerate(brackets.items()):
            share = (rank - below + 0.5) / n
            if n <= bracket_rows:
                looks.append(F.expr(f"percentile_disc({share!r}D) WITHIN GROUP (ORDER BY b{i})"))
            else:
                sides = [max(share - 1 / grid - 1 / accuracy, 0.0), min(share + 1 / grid + 1 / accuracy, 1.0)]
                looks.append(F.percentile_approx(f"b{i}", sides, accuracy))
        seen = dict(zip(brackets, held.agg(*looks).first()))
        found |= {t: v for t, v in seen.items() if brackets[t][3] <= bracket_rows}
        brackets = {t: b for t, b in brackets.items() if t not in found}
        if not brackets:
            break
        counts = []
        for t in brackets:
            v, (a, b) = F.col(f"v{t[0]}"), seen[t]
            counts.append(F.struct(*[F.count_if(c) for c in (v < a, v <= a, v < b, v <= b)]))
        for t, (to_a, with_a, to_b, with_b) in zip(list(brackets), values.agg(*counts).first()):
            (a, b), (lo, hi, below, n) = seen[t], brackets[t]
            if to_a <= t[1] < with_a or to_b <= t[1] < with_b:
                found[t] = a if t[1] < with_a else b
                del brackets[t]
            elif t[1] < to_a:
                brackets[t] = (lo, a, below, to_a - below)
            elif t[1] < to_b:
                brackets[t] = (a, b, with_a, to_b - with_a)
            else:
                brackets[t] = (b, hi, with_b, below + n - with_b)

    rows = []
    for k, (metric, n) in enumerate(zip(columns, sizes)):
        for q in probabilities if n else ():
            low, high = (found[k, rank] for rank in (min(ends(n, q)), max(ends(n, q))))
            part = (n - 1) * q % 1
            if not part or low == high:
                value = low
            elif math.isinf(low) or math.isinf(high):  # their difference says nothing
                value = low * (1 - part) + high * part
            else:
                value = low + (high - low) * part
            rows.append((metric, float(q), value))
    return df.sparkSession.createDataFrame(rows, "metric string, probability double, value double")


def quartile_summary(df: DataFrame, columns) -> DataFrame:
    """Per column: count, mean, stddev, min, exact p25, p50, p75, max."""
    base = describe(df, columns)
    q = exact_quantiles(df, columns)
    wide_q = (q.groupBy("metric")
              .agg(*[F.max(F.when(F.col("probability") == p, F.col("value"))).alias(name)
                     for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]))
    return (base.join(wide_q, "metric", "left")
            .select("metric", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max"))


def demean(df: DataFrame, key: str, column: str, out: str) -> DataFrame:
    """``out`` = value minus the mean of the non-missing values of its group, as a double.

    The group means are aggregated (partial aggregation before the shuffle) and joined back on
    the key, so a group holding a large share of the rows is never sorted inside one task; adaptive
    execution broadcasts the means when they turn out small and splits skewed join partitions.
    """
    means = df.groupBy(key).agg(F.avg(nan_as_null(column)).alias("__mean"))
    value = nan_as_null(column)
    return (df.join(means, key, "left")
            .withColumn(out, (value - F.col("__mean")).cast("double"))
            .drop("__mean"))
