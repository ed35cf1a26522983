"""Streaming jobs: restartable usage totals, topic consumers and publishers.

Each job takes its source, output folder and checkpoint folder as arguments, starts one query
and returns it; :func:`tessera.streaming.state.run_until_done` drives it to its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators import traffic
from tessera.streaming import state, topics


def usage_totals_stream(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                        trigger: dict | None = None, compact_every: int = 50):
    """Per-subscriber usage totals over log files as they arrive in ``landing``.

    Lines are read with ``\\n`` as the only separator (a carriage return stays part of its line
    and is stripped by the parser). The totals are a streaming aggregation whose state lives in
    the checkpoint, so a stop and restart neither loses nor double-counts a line.
    """
    lines = spark.readStream.option("lineSep", "\n").text(landing)
    totals = traffic.totals(lines.withColumnRenamed("value", "line"))
    return state.keep_current(totals, table_path, checkpoint, ["subscriber"], trigger, compact_every)


def read_usage_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The current per-subscriber totals kept by :func:`usage_totals_stream`."""
    return state.read_latest(spark, table_path, ["subscriber"]).select(
        "subscriber", "up", "down", "total", "lines")


def consume_topic(spark: SparkSession, store: topics.TopicStore, topic_names, out: str, checkpoint: str,
                  columns=("partition", "offset", "timestamp"), trigger: dict | None = None,
                  starting: str = "earliest"):
    """Decode every record of the topics into ``out`` (exactly once through the file sink).

    A batch starts every second unless ``trigger`` says otherwise, and commits its progress at its
    end. ``starting`` is where a new consumer begins: "earliest" or, on Kafka, "latest".
    """
    records = store.read_stream(spark, topic_names, starting)
    return state.append_to_files(topics.decoded(records, columns), out, checkpoint, trigger or {"processingTime": "1 second"})


def resume_group(spark: SparkSession, store: topics.TopicStore, positions: DataFrame, topic_names, out: str,
                 checkpoint: str, trigger: dict | None = None):
    """Continue a consumer group after its committed positions; each record reaches ``out`` once.

    ``positions`` (topic, partition, position) is a static table joined to the stream; the file
    sink commits a micro-batch only after its records are written, and the checkpoint records
    which input was processed, so a second stop and restart delivers nothing twice. On Kafka, a new
    checkpoint starts reading at the positions, in the topics that have one.
    """
    starting: str | dict = "earliest"
    if store.is_kafka:
        starting = {t: p for t, p in topics.starting_offsets(positions).items() if topic_names is None or t in topic_names}
    records = store.read_stream(spark, topic_names, starting)
    chosen = topics.after_positions(records, positions)
    return state.append_to_files(topics.decoded(chosen, ("topic", "partition", "offset")), out, checkpoint, trigger)


def consume_async(spark: SparkSession, store: topics.TopicStore, topic_names, out: str, checkpoint: str,
                  trigger: dict | None = None):
    """Consume with asynchronous progress commits where the sink allows it.

    With a Kafka store, ``out`` names a topic that gets every record as a JSON object, and progress is
    committed without waiting for the commit to finish (``asyncProgressTrackingEnabled``, which Spark
    has for this sink only); a failed commit only means that a restart sends some batches again.
    On files, a replayed batch is written again beside its first attempt, and
    :func:`delivered_once` removes duplicates by (topic, partition, offset), so a record delivered
    again after a restart counts once. A failed write fails the batch, which a restart retries.
    """
    records = topics.decoded(store.read_stream(spark, topic_names, "earliest"), ("topic", "partition", "offset"))

    if store.is_kafka:
        writer = topics.as_json_records(records, "key").writeStream.format("kafka").option("topic", out)
        writer = writer.options(**{"kafka.bootstrap.servers": store.bootstrap, "checkpointLocation": checkpoint, "asyncProgressTrackingEnabled": "true"})
        return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("append").parquet(f"{out}/batch={batch_id}")

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def delivered_once(spark: SparkSession, out: str) -> DataFrame:
    """Records written by :func:`consume_async`, each (topic, partition, offset) once."""
    return spark.read.parquet(out).drop("batch").dropDuplicates(["topic", "partition", "offset"])


def latest_per_key_stream(spark: SparkSession, store: topics.TopicStore, topic: str, table_path: str,
                          checkpoint: str, trigger: dict | None = None, compact_every: int = 50):
    """Keep a table of the latest value per key of ``topic`` (tombstones are kept as state)."""
    records = store.read_stream(spark, [topic], "earliest")
    return state.keep_current(topics.latest_per_key(records), table_path, checkpoint, ["key"], trigger, compact_every)


def read_latest_per_key(spark: SparkSession, table_path: str) -> DataFrame:
    """The materialised topic: keys whose latest value is not a tombstone, decoded as text."""
    current = state.read_latest(spark, table_path, ["key"]).where(F.col("value").isNotNull())
    return current.select(topics.utf8_text(F.col("key")).alias("key"), topics.utf8_text(F.col("value")).alias("value"),
                          "partition", "offset", "timestamp")


def publish_with_report(spark: SparkSession, lines: DataFrame, store: topics.TopicStore, topic: str, key: str,
                        report_path: str, checkpoint: str, trigger: dict | None = None):
    """Publish a stream of lines under one constant key and report sent/failed counts per batch.

    The count of each batch is observed while it is written (no second pass). A batch that can't be
    sent is reported as failed and stops the query; a restart sends it again and replaces its report.
    """
    def report(session: SparkSession, batch_id: int, sent: int, failed: int) -> None:
        counts = session.createDataFrame([(batch_id, sent, failed)], "batch_id long, sent long, failed long")
        counts.write.mode("overwrite").parquet(f"{report_path}/batch={batch_id}")

    def send(df: DataFrame, batch_id: int) -> None:
        observed = Observation(f"publish_{batch_id}")
        records = df.select(F.lit(key).alias("key"), F.col("value").alias("value")).observe(
            observed, F.count(F.lit(1)).alias("rows"))
        try:
            store.write(records, topic, batch_id)
        except Exception:
            report(df.sparkSession, batch_id, 0, df.count())
            raise
        report(df.sparkSession, batch_id, observed.get["rows"], 0)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(send)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def publish_summary(spark: SparkSession, report_path: str) -> DataFrame:
    """Sum of the per-batch publish reports."""
    reports = spark.read.parquet(report_path)
    return reports.agg(F.coalesce(F.sum("sent"), F.lit(0)).cast("bigint").alias("sent"),
                       F.coalesce(F.sum("failed"), F.lit(0)).cast("bigint").alias("failed"))
