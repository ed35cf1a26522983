"""Message-topic jobs: replay, consumer lag, publishing change rows.

Topic locations come in as a :class:`tessera.streaming.topics.TopicStore`; the consumer-group
commit log is the ``consumer_commits`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import read_table
from tessera.streaming import topics


def seek(spark: SparkSession, store: topics.TopicStore, topic: str, start: int = 10, partitions=None) -> DataFrame:
    """Replay every partition of ``topic`` from offset ``start`` (inclusive), decoded.

    With the list of ``partitions``, a Kafka store reads nothing before ``start``.
    """
    assigned = {topic: dict.fromkeys(partitions, start)} if store.is_kafka and partitions else "earliest"
    records = store.read(spark, [topic], assigned)
    return topics.decoded(topics.from_offsets(records, start), ("partition", "offset", "timestamp"))


def consumer_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records between each group's last committed offset and the partition end."""
    return topics.consumer_lag(read_table(spark, sf_dir, "consumer_commits"), read_table(spark, sf_dir, "topic_records"))


def publish_changes(store: topics.TopicStore, changes: DataFrame, topic: str, key_column: str = "id") -> None:
    """Publish each change row keyed by its record key, with the whole row as a JSON value."""
    store.write(topics.as_json_records(changes, key_column), topic)


# Reference SQL (DuckDB dialect) over views topic_records and consumer_commits. Invalid UTF-8
# bytes are replaced by U+FFFD with a byte-wise decode that mirrors the streaming decoder.
CONSUMER_LAG_SQL = """
WITH c AS (
  SELECT group_id, topic, partition, arg_max(committed_offset, (commit_ts, committed_offset)) AS committed_offset
  FROM consumer_commits GROUP BY ALL),
e AS (SELECT topic, partition, MAX("offset") + 1 AS end_offset FROM topic_records GROUP BY ALL)
SELECT c.group_id, c.topic, c.partition, c.committed_offset, COALESCE(e.end_offset, 0) AS end_offset,
       COALESCE(e.end_offset, 0) - c.committed_offset AS lag
FROM c LEFT JOIN e USING (topic, partition)"""
