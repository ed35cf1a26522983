"""Sources, sinks and streaming jobs with inputs written by the tests themselves."""

import datetime as dt
import json
import uuid

from pyspark.sql import functions as F

from tessera.plans import notes, tasks
from tessera.session import work_dir
from tessera.sources import files
from tessera.streaming import jobs, state, topics

UTC = dt.timezone.utc


def _runs(spark):
    rows = [
        (1, " etl_daily", dt.datetime(2024, 3, 1, 1, 2, 3, 456789, tzinfo=UTC), None, "", None),
        (2, "ETL_DAILY", dt.datetime(2024, 3, 1, 4, 0, tzinfo=UTC), dt.datetime(2024, 3, 2, 5, 0, tzinfo=UTC),
         "SUCCESS", dt.datetime(2024, 2, 29, tzinfo=UTC)),
        (3, 'load, "quoted"', dt.datetime(2024, 3, 2, tzinfo=UTC), dt.datetime(2024, 3, 1, tzinfo=UTC), None, None),
    ]
    return spark.createDataFrame(rows, tasks.TASK_RUNS_SCHEMA)


def test_csv_round_trip_keeps_nulls_empty_text_and_micros(spark):
    out = work_dir(spark, "test-csv")
    df = _runs(spark)
    files.write_csv(df, out)
    back = files.read_csv(spark, out, tasks.TASK_RUNS_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_json_round_trip(spark):
    out = work_dir(spark, "test-json")
    df = _runs(spark)
    files.write_json_lines(df, out)
    assert sorted(map(tuple, files.read_json_lines(spark, out, tasks.TASK_RUNS_SCHEMA).collect())) == \
        sorted(map(tuple, df.collect()))


def test_text_files_read_back_without_carriage_returns(spark):
    out = work_dir(spark, "test-notes")
    lines = spark.createDataFrame([("a b\r",), ("",), ("c\td",)], "value string")
    files.write_text(lines.coalesce(1), out)
    assert [r["value"] for r in notes.read_note_files(spark, out).collect()] == ["a b", "", "c\td"]


def test_word_counts_keep_empty_tokens(spark):
    lines = spark.createDataFrame([("a  a",), ("",), ("A\t",)], "value string")
    got = {r["word"]: r["count"] for r in notes.word_counts(lines).collect()}
    assert got == {"a": 2, "": 2, "A\t": 1}
    out = work_dir(spark, "test-words")
    notes.write_word_counts(notes.word_counts(lines), out)
    assert {r["word"]: r["count"] for r in notes.read_word_counts(spark, out).collect()} == got


def _log_line(sub, up, down):
    return "\t".join(["1709252374736 ", sub, "ap", "ip", "", "", "1", "1", str(up), str(down), "200"])


def test_streaming_totals_survive_a_restart(spark):
    base = work_dir(spark, "test-stream")
    landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    first = [_log_line("s1", 1, 2), _log_line("s2", 5, 5), "broken"]
    second = [_log_line("s1", 10, 20)]
    spark.createDataFrame([(x,) for x in first], "value string").write.text(f"{landing}/a")
    state.run_until_done(jobs.usage_totals_stream(spark, landing + "/*", table, ckpt))
    spark.createDataFrame([(x,) for x in second], "value string").write.text(f"{landing}/b")
    state.run_until_done(jobs.usage_totals_stream(spark, landing + "/*", table, ckpt))
    state.run_until_done(jobs.usage_totals_stream(spark, landing + "/*", table, ckpt))   # nothing new
    state.compact(spark, table, ["subscriber"])
    spark.createDataFrame([(_log_line("s3", 1, 1),)], "value string").write.text(f"{landing}/c")
    state.run_until_done(jobs.usage_totals_stream(spark, landing + "/*", table, ckpt))
    got = {r["subscriber"]: (r["up"], r["down"], r["total"], r["lines"]) for r in jobs.read_usage_totals(spark, table).collect()}
    assert got == {"s1": (11, 22, 33, 2), "s2": (5, 5, 10, 1), "s3": (1, 1, 2, 1)}


def test_streaming_totals_are_compacted_as_they_grow(spark):
    base = work_dir(spark, "test-compaction")
    landing, table = f"{base}/landing", f"{base}/table"
    for k in range(5):
        spark.createDataFrame([(_log_line("s1", 1, k),), (_log_line(f"n{k}", 1, 1),)], "value string").write.text(f"{landing}/{k}")
        state.run_until_done(jobs.usage_totals_stream(spark, landing + "/*", table, f"{base}/ckpt", compact_every=2))
    assert state.keyed.latest_commit(spark, table, "base") > 0
    got = {r["subscriber"]: (r["up"], r["down"], r["lines"]) for r in jobs.read_usage_totals(spark, table).collect()}
    assert got == {"s1": (5, 10, 5)} | {f"n{k}": (1, 1, 1) for k in range(5)}


def test_kafka_sources_start_where_a_consumer_group_stopped(spark):
    positions = spark.createDataFrame([("t", 1, 7), ("t", 0, 5), ("u", 0, 2)], "topic string, partition int, position long")
    store = topics.TopicStore(bootstrap="broker:9092", options={"failOnDataLoss": "false"})
    got = store.kafka_options(None, topics.starting_offsets(positions))
    assert json.loads(got["assign"]) == {"t": [0, 1], "u": [0]}
    assert json.loads(got["startingOffsets"]) == {"t": {"0": 5, "1": 7}, "u": {"0": 2}}
    assert got["failOnDataLoss"] == "false" and "subscribe" not in got
    latest = store.kafka_options(["t", "u"], "latest")
    assert (latest["subscribe"], latest["startingOffsets"]) == ("t,u", "latest") and "assign" not in latest


def _records(spark, rows):
    ts0 = dt.datetime(2024, 3, 1, tzinfo=UTC)
    data = [(None if k is None else bytearray(k), None if v is None else bytearray(v), t, p, o,
             ts0 + dt.timedelta(seconds=s), 0) for k, v, t, p, o, s in rows]
    return spark.createDataFrame(data, topics.RECORD_SCHEMA)


def test_latest_per_key_and_tombstones(spark):
    rows = [(b"k1", b"v1", "t", 0, 0, 1), (b"k1", b"v2", "t", 0, 1, 2), (b"k2", b"x", "t", 1, 0, 5),
            (b"k2", None, "t", 1, 1, 6), (b"k3", b"old", "t", 0, 2, 9), (b"k3", b"new\xff", "t", 1, 2, 9),
            (None, b"nokey", "t", 0, 3, 10)]
    got = {r["key"]: r["value"] for r in topics.latest_per_key(_records(spark, rows)).collect()
           if r["value"] is not None}
    assert got == {b"k1": b"v2", b"k3": b"new\xff"}


def test_group_positions_take_latest_commit(spark):
    ts = dt.datetime(2024, 3, 1, tzinfo=UTC)
    commits = spark.createDataFrame(
        [("g", "t", 0, 5, ts, "async"), ("g", "t", 0, 3, ts + dt.timedelta(seconds=1), "async"),
         ("g", "t", 1, 2, ts, "sync"), ("g", "t", 1, 4, ts, "sync"), ("h", "t", 2, 1, ts, "auto")],
        "group_id string, topic string, partition int, committed_offset long, commit_ts timestamp, commit_mode string")
    got = {(r["topic"], r["partition"]): r["position"] for r in topics.group_positions(commits, "g").collect()}
    assert got == {("t", 0): 3, ("t", 1): 4}


def test_publish_changes_as_json(spark):
    base = work_dir(spark, "test-publish")
    store = topics.TopicStore(path=f"{base}/topics")
    df = spark.createDataFrame([(1, None, "Zoë's"), (None, 2, "x")], "id long, age long, name string")
    store.write(topics.as_json_records(df, "id"), "people")
    got = {(r["key"], json.loads(r["value"])["name"]) for r in store.read_published(spark, "people")
           .select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
           .collect()}
    assert got == {("1", "Zoë's"), (None, "x")}


def test_consumer_lag_handles_empty_partitions_and_commits_past_the_end(spark):
    ts = dt.datetime(2024, 3, 1, tzinfo=UTC)
    commits = spark.createDataFrame(
        [("g", "t", 0, 2, ts, "sync"), ("g", "t", 0, 1, ts + dt.timedelta(seconds=1), "async"),
         ("g", "t", 1, 5, ts, "auto"), ("g", "u", 0, 3, ts, "auto")],
        "group_id string, topic string, partition int, committed_offset long, commit_ts timestamp, commit_mode string")
    records = _records(spark, [(b"k", b"v", "t", 0, o, o) for o in range(4)] + [(b"k", b"v", "t", 1, 0, 1)])
    got = {(r["topic"], r["partition"]): (r["committed_offset"], r["end_offset"], r["lag"])
           for r in topics.consumer_lag(commits, records).collect()}
    assert got == {("t", 0): (1, 4, 3), ("t", 1): (5, 1, -4), ("u", 0): (3, 0, -3)}
