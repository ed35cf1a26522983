"""Enum loads, catalog safety, partition folders and routed outputs on rows built here."""

import pytest
from pyspark.sql import functions as F

from tessera.operators import enums, frames, traffic
from tessera.session import work_dir
from tessera.sources import catalog, files

LABELS = {"SUCCESS": 1, "FAILED": 2, "RUNNING": 3}


def test_enum_split_and_strict_failure(spark):
    df = spark.createDataFrame([(1, "SUCCESS"), (2, "failed"), (3, None), (4, "RUNNING "), (5, "")],
                               "id long, status string")
    valid, rejected = enums.encode(df, "status", LABELS, "code")
    assert [(r["id"], r["code"]) for r in valid.collect()] == [(1, 1)]
    assert sorted(r["id"] for r in rejected.collect()) == [2, 3, 4, 5]
    out = work_dir(spark, "test-enum")
    with pytest.raises(Exception):
        files.write_parquet(enums.encode_strict(df, "status", LABELS, "code"), out)


def test_catalog_refuses_to_drop_a_managed_table(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS test_db")
    spark.sql("DROP TABLE IF EXISTS test_db.managed_t")
    spark.sql("CREATE TABLE test_db.managed_t (x INT) USING parquet")
    with pytest.raises(RuntimeError):
        catalog.drop_external_table(spark, "test_db", "managed_t")
    spark.sql("DROP TABLE test_db.managed_t")


def test_partition_folder_names_round_trip(spark):
    out = work_dir(spark, "test-partition-names")
    values = ["Port Vell", "O'Hare", "a/b", "Lissa ", "x=y", "50%"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, city string")
    df.write.partitionBy("city").parquet(out)
    for i, v in enumerate(values):
        part = spark.read.option("basePath", out).parquet(f"{out}/city={catalog.escape_partition_value(v)}")
        assert [(r["id"], r["city"]) for r in part.collect()] == [(i, v)]


def test_split_partition_path_rejects_wrong_part_count(spark):
    cols = catalog.split_partition_path(F.col("p"), ["country", "city"])
    good = spark.createDataFrame([("a/b",)], "p string")
    assert tuple(good.select(*cols).first()) == ("a", "b")
    bad = spark.createDataFrame([("a/b/c",)], "p string")
    with pytest.raises(Exception):
        bad.select(*cols).collect()


def test_routes_write_every_folder(spark):
    from tessera.plans import flow

    out = work_dir(spark, "test-routes")
    lines = spark.createDataFrame(
        [("f", 0, "\t".join(["1 ", "12", "a", "b", "", "", "1", "1", "3", "4", "200"]))],
        "source_file string, byte_offset long, line string")
    routed = traffic.with_route(traffic.usage_records(lines), 6)
    files.write_text(routed.select("route", F.lit("x").alias("value")), out, partition_by=["route"])
    flow._ensure_route_folders(spark, out, 6)
    import os
    if out.startswith("/"):
        assert sorted(d for d in os.listdir(out) if d.startswith("route=")) == [f"route={i}" for i in range(6)]


def test_transpose_summary(spark):
    summary = spark.createDataFrame([("B1", 2, 1.5), ("B2", 3, None)], "band string, versions long, max_tilt double")
    t = frames.transpose_summary(summary, "band", ["versions", "max_tilt"])
    rows = {r["statistic"]: (r["B1"], r["B2"]) for r in t.collect()}
    assert rows == {"versions": (2.0, 3.0), "max_tilt": (1.5, None)}


def test_head_and_tail(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    assert [r["k"] for r in frames.head(df, 3, [F.col("k")]).collect()] == [0, 1, 2]
    assert [r["k"] for r in frames.tail(df, 3, [F.col("k")], [F.col("k").desc()]).collect()] == [97, 98, 99]
