"""The topic monitor is stopped between single records, which must change nothing."""

from datetime import datetime, timedelta, timezone

import pytest

from tessera.streaming import monitor, state, topics

START = datetime(2024, 3, 15, tzinfo=timezone.utc)
# (minutes after the monitor joins, key, value) of one made-up partition, in offset order.
RECORDS = [(-90, b"a", b"x"), (5, b"a", b"x"), (-30, b"a", b"x"), (70, b"a", None), (71, b"a", None), (72, None, None), (73, None, None), (74, b"", b""), (10, b"a", b"x")]


@pytest.mark.parametrize("sizes", [(9,), (1, 1, 1, 1, 1, 4)], ids=["at once", "one by one"])
def test_restarts_change_nothing(spark, tmp_path, sizes):
    store = topics.TopicStore(path=str(tmp_path / "topics"))
    rows = [(k, v, "t", 0, i, START + timedelta(minutes=m), 0) for i, (m, k, v) in enumerate(RECORDS)]
    for n, size in enumerate(sizes):
        first = sum(sizes[:n])
        spark.createDataFrame(rows[first: first + size], topics.RECORD_SCHEMA).coalesce(1).write.parquet(f"{store.path}/arrival={n}")
        state.run_until_done(monitor.monitor_topics(spark, store, str(tmp_path / "out"), str(tmp_path / "checkpoint"), "2024-03-15 00:00:00"))
    got = monitor.read_monitor(spark, str(tmp_path / "out")).selectExpr("unix_seconds(hour) - unix_seconds(timestamp'2024-03-15 00:00:00+00:00') s", "records", "tombstones", "retries")
    assert {tuple(r) for r in got.collect()} == {(0, 2, 0, 0), (-3600, 1, 0, 1), (3600, 5, 4, 2)}
