"""Work that is run again: retried loads, restarted publishers, and names that move to a new snapshot."""

import uuid

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from tessera.plans import person
from tessera.session import work_dir
from tessera.sources import catalog, files
from tessera.streaming import jobs, state, topics


def test_failed_batch_is_reported_and_sent_after_a_restart(spark):
    base = work_dir(spark, "test-failed-publish")
    spark.createDataFrame([("x",), ("y",)], "value string").write.text(f"{base}/landing")

    class Broken(topics.TopicStore):
        def write(self, records, topic, batch_id=None):
            raise OSError("the sink is down")

    def publish(store):
        lines = spark.readStream.text(f"{base}/landing")
        state.run_until_done(jobs.publish_with_report(spark, lines, store, "t", "k", f"{base}/reports", f"{base}/ckpt"))
        return tuple(jobs.publish_summary(spark, f"{base}/reports").first())

    with pytest.raises(Exception):
        publish(Broken(path=f"{base}/topics"))
    assert tuple(jobs.publish_summary(spark, f"{base}/reports").first()) == (0, 2)
    store = topics.TopicStore(path=f"{base}/topics")
    assert publish(store) == (2, 0)
    assert store.read_published(spark, "t").count() == 2


def test_published_name_moves_from_snapshot_to_snapshot(spark):
    base = work_dir(spark, "test-publish-snapshot")
    schema = spark.createDataFrame([], "id long, city string").schema
    seen, last = [], None
    for n in (1, 2):
        spark.range(n).write.parquet(f"{base}/{n}")
        last = catalog.publish_snapshot(spark, "snapshots", "people", base, schema, ("city",), [(("",), f"{base}/{n}")], last)
        seen.append(sorted(tuple(r) for r in spark.table("snapshots.people").collect()))
    assert seen == [[(0, "")], [(0, ""), (1, "")]]
    assert {t.name for t in spark.catalog.listTables("snapshots") if not t.isTemporary} == {"people", last}


def test_text_table_keeps_empty_text_after_the_separator(spark):
    folder = work_dir(spark, "test-text-table")
    files.write_text(spark.createDataFrame([("1\tbackup,",), ("2\tload",), ("3,a,b",)], "value string"), folder)
    schema = StructType([StructField("id", StringType()), StructField("name", StringType())])
    rows = spark.table(catalog.create_text_table(spark, "snapshots", "lines", schema, folder, ","))
    assert sorted(map(tuple, rows.collect())) == [("1\tbackup", ""), ("2\tload", None), ("3", "a")]


def test_keyed_reads_shuffle_once(spark, small_dir):
    for job in (person.person_incremental, person.person_range, person.person_as_of):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1, job.__name__
