"""As-of join: attach to each left row the latest right row at or before it, per key.

Semantics follow the backward as-of merge: equal times match, there is no tolerance, unmatched
left rows are kept with NULLs, and the matched right row is carried whole (a NULL field is never
filled from an older right row). Among right rows sharing the key and time, the greatest
tie-break value wins.

:func:`asof_join` is native Spark. The right rows are first reduced to one row per (key, time)
and given a validity interval ``[time, next time)`` with a window over the right side only; the
join is then an equi-join on the key with an interval condition, so each left row keeps exactly
one interval. With a bucket width the intervals are also listed per time bucket and the bucket
joins the key (the usual way to turn a range join into an equi-join), so even a key with very
many right rows offers each left row only the few intervals of its own bucket. Adaptive execution
splits a key whose left rows crowd one partition, because the right side of an outer join can be
replicated.

:func:`asof_join_cogrouped` is the function form: the keys' time buckets are dealt to groups, and each
group of both sides is merged with pandas inside one task. A bucket also gets the right row that is
in force when it starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
              tie_break: str, right_columns, bucket_width: float | None = None) -> DataFrame:
    """Left rows with the columns of their as-of right row (``right_columns``, NULL if none).

    With ``bucket_width``, times are also grouped into buckets of that width: each right interval
    is listed under every bucket it overlaps and the join key includes the bucket, so a key with
    many right rows never pairs a left row with more than the intervals of one bucket.
    """
    carried = [c for c in right_columns if c not in (key,)]
    others = [c for c in carried if c not in (tie_break, right_time)]
    reduced = validity_intervals(right, key, right_time, tie_break, others)
    intervals = reduced.select(F.col(key).alias("__rk"), F.col("from_time").alias("__from"),
                               F.col("to_time").alias("__to"), F.struct(tie_break, *others).alias("__r"))
    cond = (
        (F.col(key) == F.col("__rk"))
        & (F.col(left_time) >= F.col("__from"))
        & (F.col("__to").isNull() | (F.col(left_time) < F.col("__to")))
    )
    if bucket_width:
        intervals = _by_bucket(intervals, left, left_time, "__from", "__to", bucket_width)
        left = left.withColumn("__lbucket", F.floor(F.col(left_time) / F.lit(bucket_width)))
        cond = cond & (F.col("__lbucket") == F.col("__bucket"))
    joined = left.join(intervals, cond, "left")
    out = [F.col(c) for c in left.columns if c != "__lbucket"]
    for c in carried:
        if c == right_time:
            out.append(F.col("__from").alias(c))
        else:
            out.append(F.col(f"__r.{c}").alias(c))
    return joined.select(*out)


def _by_bucket(intervals: DataFrame, left: DataFrame, left_time: str, start: str, end: str, width: float) -> DataFrame:
    """List each interval under every time bucket it overlaps, as ``__bucket``."""
    # The newest left time closes open-ended intervals (one aggregated value).
    newest = left.agg(F.max(left_time)).first()[0]
    first = F.floor(F.col(start) / F.lit(width))
    last = F.greatest(F.floor(F.coalesce(F.col(end), F.lit(newest), F.col(start)) / F.lit(width)), first)
    return intervals.withColumn("__bucket", F.explode(F.sequence(first, last)))


def validity_intervals(right: DataFrame, key: str, time: str, tie_break: str, columns) -> DataFrame:
    """Per key, the right rows as intervals ``[from_time, to_time)``: one row per (key, time) with the
    greatest tie-break value, valid until the key's next time (NULL for the newest)."""
    per_time = (right.groupBy(key, time)
                .agg(F.max(F.struct(F.col(tie_break), *[F.col(c) for c in columns])).alias("__r")))
    nxt = F.lead(time).over(Window.partitionBy(key).orderBy(time))
    return per_time.select(key, F.col(time).alias("from_time"), nxt.alias("to_time"),
                           F.col(f"__r.{tie_break}").alias(tie_break), *[F.col(f"__r.{c}").alias(c) for c in columns])


def asof_join_cogrouped(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                        tie_break: str, right_columns, schema: StructType, bucket_width: float, group_rows: int = 100_000) -> DataFrame:
    """The same join as :func:`asof_join`, computed by a pandas function on groups of both sides.

    A group holds the rows of many keys and buckets, about ``group_rows`` of the left side, so that one call
    serves many small keys; one key's bucket is never split. Groups arrive unsorted: one search over
    (key, time) finds every left row's partner.
    """
    right_cols = list(right_columns)
    left_cols = list(left.columns)
    out_names = schema.fieldNames()
    out_types = {f.name: f.dataType.typeName() for f in schema.fields}

    def nullable(values, mask, name):
        import numpy as np
        import pandas as pd

        kind = out_types[name]
        mask = np.asarray(mask, dtype=bool)
        if kind in ("long", "integer", "short", "byte"):
            return pd.arrays.IntegerArray(np.where(mask, 0, values).astype("int64"), mask)
        if kind in ("double", "float"):
            return pd.arrays.FloatingArray(np.where(mask, 0.0, values).astype("float64"), mask)
        return pd.Series(np.where(mask, None, values), dtype=object)

    def merge(lpdf, rpdf):
        import numpy as np
        import pandas as pd

        if lpdf.empty:
            return pd.DataFrame({n: pd.Series(dtype="object") for n in out_names})
        # Keys and times as small numbers, so that one number orders a row by both.
        keys, _ = pd.factorize(pd.concat([rpdf[key], lpdf[key]], ignore_index=True))
        _, times = np.unique(np.concatenate([rpdf[right_time].to_numpy("int64"), lpdf[left_time].to_numpy("int64")]), return_inverse=True)
        place = keys * (times.max() + 1) + times
        order = np.argsort(place[:len(rpdf)], kind="stable")
        r, lt = rpdf.iloc[order], lpdf[left_time]
        pos = np.searchsorted(place[order], place[len(rpdf):], side="right") - 1
        take = np.maximum(pos, 0)
        unmatched = (pos < 0) | (keys[len(rpdf):] < 0)
        if len(r):
            unmatched |= keys[order][take] != keys[len(rpdf):]
        out = {}
        for c in left_cols:
            col = lpdf[c]
            out[c] = nullable(col.to_numpy(), col.isna().to_numpy(), c)
        for c in right_cols:
            if len(r):
                col = r[c].to_numpy()[take]
                missing = unmatched | pd.isna(r[c]).to_numpy()[take]
            else:
                col = np.zeros(len(lt), dtype="int64") if out_types[c] in ("long", "integer") else \
                    np.full(len(lt), None, dtype=object)
                missing = np.ones(len(lt), dtype=bool)
            out[c] = nullable(col, missing, c)
        return pd.DataFrame({n: out[n] for n in out_names})

    others = [c for c in right_cols if c not in (tie_break, right_time)]
    intervals = validity_intervals(right, key, right_time, tie_break, others).withColumnRenamed("from_time", right_time)
    right = _by_bucket(intervals, left, left_time, right_time, "to_time", bucket_width).drop("to_time")
    left = left.withColumn("__bucket", F.floor(F.col(left_time) / F.lit(bucket_width)))
    group = F.pmod(F.xxhash64(key, "__bucket"), F.lit(left.count() // group_rows + 1)).alias("__group")
    return left.groupBy(group).cogroup(right.groupBy(group)).applyInPandas(merge, schema)
