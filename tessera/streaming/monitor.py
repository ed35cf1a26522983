"""Live monitor of message topics: counts from the moment it joins, with a memory of each partition's last record."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.functions.dates import MICROS_PER_SECOND
from tessera.streaming import state, topics

HOUR = 3600 * MICROS_PER_SECOND


def _counts(join_at: int):
    """Count one partition's new records per hour; the state is its last received offset and content."""

    def run(key: tuple, batches: Iterator, memory: GroupState) -> Iterator:
        import numpy as np
        import pandas as pd

        rows = pd.concat(list(batches)).sort_values("offset", kind="stable")
        last, mark = memory.get if memory.exists else (None, None)
        if last is None:  # not joined yet: the first record at or after that time opens the partition
            late = np.flatnonzero(rows["us"].to_numpy() >= join_at)
            rows = rows[late[0]:] if len(late) else rows[:0]
        else:
            rows = rows[rows["offset"] > last]
        if not len(rows):
            return
        offsets, marks = rows["offset"].to_numpy(), rows["mark"].to_numpy()
        before = np.concatenate([[-2 if last is None else last], offsets[:-1]])
        same = np.concatenate([[marks[0] == mark], marks[1:] == marks[:-1]])
        hours = rows["us"].to_numpy() // HOUR
        counted = pd.DataFrame({"hour": hours, "records": 1, "tombstones": rows["tombstone"].to_numpy().astype(int), "retries": (same & (offsets == before + 1)).astype(int)})
        memory.update((int(offsets[-1]), str(marks[-1])))
        counted = counted.groupby("hour", as_index=False).sum()
        counted.insert(0, "topic", key[0])
        yield counted

    return run


def monitor_topics(spark: SparkSession, store: topics.TopicStore, out: str, checkpoint: str, join_at: str, trigger: dict | None = None):
    """Count records, tombstones and producer retries of all topics from ``join_at`` (UTC) on.

    In each partition the monitor receives the first record at or after that time and all later offsets. A
    retry repeats key and value of the record directly before it. Each partition's state is its last offset and a
    digest of that record, so a stop between any two records changes nothing. A micro-batch holds a partition's
    new records in one task, as a few numbers each; limit it with the source's own batch size
    (``maxOffsetsPerTrigger``). Counts of each batch are appended to ``out``; see :func:`read_monitor`.
    """
    start = int(spark.sql(f"SELECT unix_micros(to_timestamp('{join_at}+00:00'))").first()[0])
    text = lambda c: F.coalesce(F.hex(c), F.lit("-"))
    records = store.read_stream(spark, None).select(
        "topic", "partition", "offset", F.unix_micros("timestamp").alias("us"), F.col("value").isNull().alias("tombstone"),
        F.sha2(F.concat(text("key"), F.lit(":"), text("value")), 256).alias("mark"))
    counted = records.groupBy("topic", "partition").applyInPandasWithState(
        _counts(start), "topic string, hour long, records long, tombstones long, retries long", "last long, mark string", "append", GroupStateTimeout.NoTimeout)
    return state.append_to_files(counted, out, checkpoint, trigger)


def read_monitor(spark: SparkSession, out: str) -> DataFrame:
    """Counts per topic and hour so far."""
    counts = spark.read.schema("topic string, hour long, records long, tombstones long, retries long").parquet(out)
    sums = counts.groupBy("topic", "hour").agg(*[F.sum(c).alias(c) for c in ("records", "tombstones", "retries")])
    return sums.withColumn("hour", F.timestamp_micros(F.col("hour") * HOUR))


# Reference SQL (DuckDB dialect) over a view named topic_records, for a monitor that joins on 15 March 2024.
TOPIC_LIVE_MONITOR_SQL = """
WITH j AS (SELECT topic, partition, MIN("offset") AS joined FROM topic_records WHERE timestamp >= TIMESTAMPTZ '2024-03-15 00:00:00+00' GROUP BY ALL),
r AS (SELECT t.*, lag("offset") OVER w AS o, lag(key) OVER w AS k, lag(value) OVER w AS v
      FROM topic_records t JOIN j ON t.topic = j.topic AND t.partition = j.partition AND t."offset" >= joined
      WINDOW w AS (PARTITION BY t.topic, t.partition ORDER BY t."offset"))
SELECT topic, make_timestamp(epoch_us(timestamp) // 3600000000 * 3600000000) AS hour, COUNT(*) AS records, COUNT(*) FILTER (value IS NULL) AS tombstones,
       COUNT(*) FILTER (o = "offset" - 1 AND k IS NOT DISTINCT FROM key AND v IS NOT DISTINCT FROM value) AS retries
FROM r GROUP BY ALL"""
