"""Rare but permitted values: empty partition text, reloads, carriage returns, NULL markers, huge timestamps."""

from pyspark.sql import functions as F

from tessera.operators import keyed, stats, traffic
from tessera.plans import flow, notes
from tessera.plans.person import PAYLOAD, PERSON
from tessera.sources import files

BATCH = "batch_id long, ts long, op string, id long, country string, city string, name string, age long"


def _table(spark, path):
    return {(r.id, r.country, r.city): (r.name, r.commit) for r in keyed.cow_read(spark, path).collect()}


def test_empty_city_in_load_upsert_delete_and_reload(spark, tmp_path):
    path, lost = str(tmp_path / "t"), str(tmp_path / "lost")
    first = [(1, 1, "upsert", 1, "A", "", "x", 1), (1, 1, "upsert", 2, "A", "b", "y", 1), (1, 1, "upsert", None, "A", "b", "n", 1)]
    second = [(2, 2, "upsert", 1, "A", "", "z", 2), (2, 2, "upsert", 3, "", "", "w", 2)]
    one, two = (spark.createDataFrame(rows, BATCH) for rows in (first, second))
    keyed.cow_apply(spark, path, one, PERSON, PAYLOAD, quarantine=lost)
    keyed.cow_apply(spark, path, one, PERSON, PAYLOAD, quarantine=lost)
    assert spark.read.parquet(lost).count() == 1
    keyed.cow_apply(spark, path, two, PERSON, PAYLOAD)
    assert _table(spark, path) == {(1, "A", ""): ("z", 2), (2, "A", "b"): ("y", 1), (3, "", ""): ("w", 2)}
    keyed.cow_delete(spark, path, spark.createDataFrame([(1, "A", "")], "id long, country string, city string"), PERSON, 3)
    assert set(_table(spark, path)) == {(2, "A", "b"), (3, "", "")}
    keyed.cow_apply(spark, path, one, PERSON, PAYLOAD, overwrite=True)
    assert _table(spark, path) == {(1, "A", ""): ("x", 1), (2, "A", "b"): ("y", 1)}
    keyed.cow_apply(spark, path, two, PERSON, PAYLOAD)
    assert _table(spark, path)[1, "A", ""] == ("z", 2)


def _line(epoch="1709251200000", sub="13", up="12", status="200"):
    return "\t".join([epoch + " ", sub, "a:b", "1.1.1.1", "h", "c", "1", "1", up, "5", status])


def test_strict_counters_routes_and_huge_timestamps(spark, tmp_path):
    lines = [_line(), _line(up="12\r"), _line(sub="13\r"), _line(epoch="9" * 18 + "1")]
    rows = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "source_file string, byte_offset long, line string")
    assert [r.line for r in traffic.rejected_lines(rows).select("line").collect()] == [lines[1]]
    routes = {r.subscriber: r.route for r in traffic.with_route(traffic.usage_records(rows), 6).collect()}
    assert routes == {"13": 1, "13\r": 0}
    rows.write.parquet(str(tmp_path / "flow_log.parquet"))
    assert flow.flow_daily_totals(spark, str(tmp_path)).count() == 3


def test_log_without_a_valid_line(spark, tmp_path):
    spark.createDataFrame([("f", 0, "junk")], "source_file string, byte_offset long, line string").write.parquet(str(tmp_path / "flow_log.parquet"))
    assert flow.flow_log_load(spark, str(tmp_path)).count() == 0


def test_one_carriage_return_goes(spark, tmp_path):
    (tmp_path / "n.txt").write_bytes(b"a\r\r\nb\r\nc\n")
    assert [r.value for r in notes.read_note_files(spark, str(tmp_path / "n.txt")).collect()] == ["a\r", "b", "c"]


def test_csv_keeps_text_that_looks_like_the_null_marker(spark, tmp_path):
    texts = [None, "", "\\N", "\\\\N", "\\", "a\\", '"', '\\"', "a,b", " x "]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    files.write_csv(df, str(tmp_path / "c"))
    assert {r.i: r.t for r in files.read_csv(spark, str(tmp_path / "c"), df.schema).collect()} == dict(enumerate(texts))


def test_routes_keep_carriage_returns(spark, tmp_path):
    rows = [("f", i, x) for i, x in enumerate([_line(sub="13\r"), _line(sub="14")])]
    spark.createDataFrame(rows, "source_file string, byte_offset long, line string").write.parquet(str(tmp_path / "flow_log.parquet"))
    assert {(r.subscriber, r.total) for r in flow.flow_route_partitions(spark, str(tmp_path)).collect()} == {("13\r", 17), ("14", 17)}


def test_quartiles_of_infinite_values(spark):
    inf = float("inf")
    df = spark.createDataFrame([(v,) for v in (-inf, -inf, 1.0, inf, inf, inf)], "v double")
    got = {r.probability: r.value for r in stats.exact_quantiles(df, ["v"]).collect()}
    assert got == {0.25: -inf, 0.5: inf, 0.75: inf}
