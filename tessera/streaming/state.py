"""Tables kept current by streaming queries, and the runner that drives a query to its end.

A streaming aggregation holds its state in the checkpoint's state store, partitioned by the
grouping key across ``spark.sql.shuffle.partitions``. In update mode each micro-batch emits only
the keys whose values changed; :func:`keep_current` writes those rows to their own folder
``batch=<id>`` and records the batch in the table's commit log. Readers take, per key, the row of
the newest recorded batch, so the write per batch is proportional to the keys it touched, not to
the table. A retried batch adds equal rows, readers only see recorded batches, and a
restart resumes from the checkpoint, so a stop at any point loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import keyed


def write_changes(batch: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows and record the batch as committed.

    A batch that runs again adds the same rows again, of which readers take one per key.
    """
    location = f"{table_path}/changes/batch={int(batch_id)}"
    batch.write.mode("append").parquet(location)
    keyed.record_commit(batch.sparkSession, table_path, int(batch_id), "changes", location, batch.schema)


def read_latest(spark: SparkSession, table_path: str, key_columns) -> DataFrame:
    """Current rows of a table kept by :func:`keep_current`: per key, the newest recorded batch.

    A compacted base (see :func:`compact`) stands for every batch up to its number, so a read
    scans the base plus the batches recorded after it.
    """
    newest = keyed.latest_commit(spark, table_path, "changes")
    if newest is None:
        raise FileNotFoundError(f"no batch recorded at {table_path}")
    changes = spark.read.parquet(f"{table_path}/changes").where(F.col("batch") <= F.lit(newest))
    base_batch = keyed.latest_commit(spark, table_path, "base")
    if base_batch is not None:
        base = spark.read.parquet(f"{table_path}/base/v={base_batch}").withColumn("batch", F.lit(base_batch))
        changes = base.unionByName(changes.where(F.col("batch") > F.lit(base_batch)).select(*base.columns))
    values = [c for c in changes.columns if c not in key_columns and c != "batch"]
    latest = changes.groupBy(*key_columns).agg(F.max(F.struct("batch", *values)).alias("__row"))
    return latest.select(*key_columns, *[F.col(f"__row.{c}").alias(c) for c in values])


def compact(spark: SparkSession, table_path: str, key_columns) -> int | None:
    """Fold every recorded batch into a base, so later reads scan the base and newer batches only.

    Safe while the stream runs: the base covers the batches recorded when it started, and batches
    recorded later are still read from their own folders. Returns the batch the base covers.
    """
    newest = keyed.latest_commit(spark, table_path, "changes")
    if newest is None or newest == keyed.latest_commit(spark, table_path, "base"):
        return newest
    current = read_latest(spark, table_path, key_columns)
    location = f"{table_path}/base/v={newest}"
    current.write.mode("append").parquet(location)
    keyed.record_commit(spark, table_path, newest, "base", location)
    return newest


def _start(writer, trigger: dict):
    return writer.trigger(**trigger).start()


def keep_current(aggregated: DataFrame, table_path: str, checkpoint: str, key_columns,
                 trigger: dict | None = None, compact_every: int = 50):
    """Run a streaming aggregation in update mode, writing each batch's changed rows.

    Read the table with :func:`read_latest`. Every ``compact_every`` batches their rows are folded into
    a base, so a read never scans more than that many batches besides it. ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (default: process what is available, then stop). Returns the started query.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, table_path, batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, table_path, key_columns)

    writer = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, trigger or {"availableNow": True})


def append_to_files(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                    fmt: str = "parquet"):
    """Append a stream to files with the exactly-once file sink (its log lists committed files)."""
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    return _start(writer, trigger or {"availableNow": True})


def run_until_done(query, timeout_seconds: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def run_until_idle(query) -> None:
    """Let a query with a processing-time trigger work off what has arrived, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
