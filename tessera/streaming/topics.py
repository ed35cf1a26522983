"""Message-topic input and output: consume, replay, resume, publish and materialise topics.

Records have the shape a Kafka source delivers: ``key binary, value binary, topic string,
partition int, offset long, timestamp timestamp, timestampType int``. A :class:`TopicStore`
names where topics live: a Kafka cluster (``bootstrap`` servers) or a folder of record files with
that schema (the same jobs then run on files, for instance in tests or for replays from an
archive). Progress lives in Structured Streaming checkpoints, not in consumer groups: a restarted
query continues after the last committed micro-batch, and the file sink or an idempotent
``foreachBatch`` writer makes each record reach the output once.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tessera.functions.text import utf8_text

RECORD_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])


@dataclass(frozen=True)
class TopicStore:
    """Where topics live: Kafka servers, or a folder of record files (one sub-folder per topic)."""

    bootstrap: str | None = None
    path: str | None = None
    publish_path: str | None = None
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap is not None

    def kafka_options(self, topics, starting: str | dict = "earliest") -> dict:
        """Options of a Kafka source.

        ``starting`` is "earliest", "latest", or {topic: {partition: offset}}; the last reads just the
        partitions that it names. Without ``topics``, all topics are read.
        """
        if isinstance(starting, dict):
            chosen = {"assign": json.dumps({t: sorted(p) for t, p in starting.items()}),
                      "startingOffsets": json.dumps({t: {str(p): o for p, o in sorted(parts.items())} for t, parts in starting.items()})}
        else:
            chosen = {"subscribePattern": ".*"} if topics is None else {"subscribe": ",".join(topics)}
            chosen["startingOffsets"] = starting
        return {"kafka.bootstrap.servers": self.bootstrap, **chosen, **self.options}

    def _of_topics(self, records: DataFrame, topics, starting: str | dict) -> DataFrame:
        if starting != "earliest":
            raise ValueError("a file-backed topic store replays from the earliest record")
        return records if topics is None else records.where(F.col("topic").isin(list(topics)))

    def read_stream(self, spark: SparkSession, topics, starting: str | dict = "earliest") -> DataFrame:
        """A streaming DataFrame of the topics' records; see :meth:`kafka_options` for where it starts."""
        if self.is_kafka:
            return spark.readStream.format("kafka").options(**self.kafka_options(topics, starting)).load()
        return self._of_topics(spark.readStream.schema(RECORD_SCHEMA).parquet(self.path), topics, starting)

    def read(self, spark: SparkSession, topics, starting: str | dict = "earliest") -> DataFrame:
        """A bounded read of the topics' records, from ``starting`` to what is there now."""
        if self.is_kafka:
            return spark.read.format("kafka").options(**self.kafka_options(topics, starting)).load()
        return self._of_topics(spark.read.schema(RECORD_SCHEMA).parquet(self.path), topics, starting)

    def write(self, records: DataFrame, topic: str, batch_id: int | None = None) -> None:
        """Publish ``key``/``value`` rows to ``topic``. A failed send fails the job.

        On files, a batch that is sent again under its ``batch_id`` takes the place of its first attempt.

        Kafka's producer sends asynchronously and flushes at the end of each task, so no record
        waits for the one before it.
        """
        rows = records.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        if self.is_kafka:
            writer = rows.withColumn("topic", F.lit(topic)).write.format("kafka")
            writer = writer.option("kafka.bootstrap.servers", self.bootstrap)
            for k, v in self.options.items():
                writer = writer.option(k, v)
            writer.save()
            return
        folder = f"{self._published}/topic={topic}"
        if batch_id is None:
            rows.write.mode("append").parquet(f"{folder}/single")
        else:
            rows.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    def read_published(self, spark: SparkSession, topic: str) -> DataFrame:
        """Records published to ``topic`` (file-backed stores)."""
        return spark.read.option("recursiveFileLookup", True).parquet(f"{self._published}/topic={topic}")

    @property
    def _published(self) -> str:
        return self.publish_path or f"{self.path.rstrip('/')}_published"


def decoded(records: DataFrame, columns=("partition", "offset", "timestamp")) -> DataFrame:
    """Records with key and value decoded from UTF-8 (invalid bytes become U+FFFD)."""
    return records.select(*columns, utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"))


def from_offsets(records: DataFrame, start: int) -> DataFrame:
    """Records at or after offset ``start`` in every partition (an assigned replay position)."""
    return records.where(F.col("offset") >= F.lit(start))


def group_positions(commits: DataFrame, group: str) -> DataFrame:
    """The next offset to read per (topic, partition) for a consumer group.

    The group's latest commit wins: greatest commit time, ties by greatest committed offset.
    """
    latest = (commits.where(F.col("group_id") == group)
              .groupBy("topic", "partition")
              .agg(F.max(F.struct("commit_ts", "committed_offset")).alias("c")))
    return latest.select("topic", "partition", F.col("c.committed_offset").alias("position"))


def starting_offsets(positions: DataFrame) -> dict:
    """Positions (one row per topic partition) as {topic: {partition: offset}}."""
    out: dict = {}
    for r in positions.select("topic", "partition", "position").collect():
        out.setdefault(r["topic"], {})[r["partition"]] = r["position"]
    return out


def after_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's position; partitions without a position give nothing.

    ``positions`` has one row per topic partition, so every task gets it whole and the records of a
    busy partition stay spread over the tasks that read them.
    """
    return (records.join(F.broadcast(positions), ["topic", "partition"], "inner")
            .where(F.col("offset") >= F.col("position")).drop("position"))


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per (group, topic, partition): last committed offset, partition end and their difference."""
    latest = (commits.groupBy("group_id", "topic", "partition")
              .agg(F.max(F.struct("commit_ts", "committed_offset")).alias("c"))
              .select("group_id", "topic", "partition", F.col("c.committed_offset").alias("committed_offset")))
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    return (latest.join(ends, ["topic", "partition"], "left")
            .select("group_id", "topic", "partition", "committed_offset",
                    F.coalesce("end_offset", F.lit(0).cast("bigint")).alias("end_offset"))
            .withColumn("lag", F.col("end_offset") - F.col("committed_offset")))


def latest_per_key(records: DataFrame) -> DataFrame:
    """Per key (compared as bytes): the record with the greatest (timestamp, partition, offset).

    Works on a static table or, as a streaming aggregation, on a stream (state per key).
    """
    return (records.where(F.col("key").isNotNull())
            .groupBy("key")
            .agg(F.max(F.struct("timestamp", "partition", "offset", "value")).alias("r"))
            .select("key", "r.value", "r.partition", "r.offset", "r.timestamp"))


def as_json_records(df: DataFrame, key_column: str) -> DataFrame:
    """``key`` = the key column as text, ``value`` = the whole row as a JSON object (NULL kept)."""
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(F.col(key_column).cast("string").alias("key"), value.alias("value"))
