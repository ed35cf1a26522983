"""Column functions: geohash, text, dates and PNG decoding, against independent computations."""

import datetime as dt
import struct
import zlib

import pytest
from pyspark.sql import functions as F

from tessera.functions import dates, geohash, text

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def bisect_geohash(lat, lon, precision):
    """The textbook geohash by interval bisection, longitude first."""
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits, out, even = [], [], True
    while len(out) < precision:
        if even:
            mid = (lon_lo + lon_hi) / 2
            bits.append(1 if lon >= mid else 0)
            lon_lo, lon_hi = (mid, lon_hi) if lon >= mid else (lon_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bits.append(1 if lat >= mid else 0)
            lat_lo, lat_hi = (mid, lat_hi) if lat >= mid else (lat_lo, mid)
        even = not even
        if len(bits) == 5:
            out.append(ALPHABET[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


POINTS = [("31.18374", "121.221432"), ("-33.666257", "18.510136"), (" 1e1 ", "-0.5"), ("-90", "-180"),
          ("89.9999999", "179.9999999"), ("0", "0"), ("45.5", "-122.25")]
BAD = [("90", "0"), ("0", "180"), ("abc", "1"), ("N/A", "1"), ("", "1"), ("31,25", "1"), ("NaN", "1"),
       ("inf", "1"), (None, "1"), ("1", "-180.0001")]


def test_geohash_matches_bisection(spark):
    df = spark.createDataFrame(POINTS, "lat string, lon string")
    got = df.select(geohash.geohash_of_text(F.col("lat"), F.col("lon"), 10).alias("g")).collect()
    for (lat, lon), row in zip(POINTS, got):
        assert row["g"] == bisect_geohash(float(lat), float(lon), 10)


def test_geohash_bad_input_is_null_and_prefix_law(spark):
    df = spark.createDataFrame(BAD + POINTS, "lat string, lon string")
    rows = df.select(geohash.geohash_of_text(F.col("lat"), F.col("lon"), 10).alias("g10"),
                     geohash.geohash_of_text(F.col("lat"), F.col("lon"), 5).alias("g5")).collect()
    assert all(r["g10"] is None for r in rows[:len(BAD)])
    assert all(r["g10"].startswith(r["g5"]) for r in rows[len(BAD):])


def test_utf16_length(spark):
    values = ["abc", "a\U0001F600b", "", None, "​x", "é"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["n"] for r in df.select(text.length_or_zero(df, "v").alias("n")).collect()]
    assert got == [len(v.encode("utf-16-le")) // 2 if v is not None else 0 for v in values]


def test_length_rejects_arrays(spark):
    df = spark.createDataFrame([(["a"],)], "v array<string>")
    with pytest.raises(TypeError):
        text.length_or_zero(df, "v")


def test_split_semantics(spark):
    df = spark.createDataFrame([(" a  b ",), ("",), ("x\ty",)], "v string")
    rows = df.select(text.split_literal(F.col("v"), " ").alias("s"), text.split_whitespace(F.col("v")).alias("w")).collect()
    assert rows[0]["s"] == ["", "a", "", "b", ""] and rows[0]["w"] == ["", "a", "b", ""]
    assert rows[1]["s"] == [""] and rows[1]["w"] == [""]
    assert rows[2]["s"] == ["x\ty"] and rows[2]["w"] == ["x", "y"]


def test_utf8_decoding_replaces_invalid_bytes(spark):
    blobs = [b"ok", b"a\xff\xfeb", b"\xe2\x82", None, "é".encode()]
    df = spark.createDataFrame([(None if b is None else bytearray(b),) for b in blobs], "b binary")
    got = [r["s"] for r in df.select(text.utf8_text(F.col("b")).alias("s")).collect()]
    assert got == [None if b is None else b.decode("utf-8", "replace") for b in blobs]


def test_dates_in_utc(spark):
    utc = dt.timezone.utc
    rows = [(dt.datetime(2024, 3, 1, 0, 0, 5, tzinfo=utc), dt.datetime(2024, 3, 2, 1, 0, 5, tzinfo=utc)),
            (dt.datetime(2024, 3, 1, 23, 59, 59, 999999, tzinfo=utc), dt.datetime(2024, 3, 1, 23, 59, 54, tzinfo=utc)),
            (dt.datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=utc), None)]
    df = spark.createDataFrame(rows, "b timestamp, e timestamp")
    got = df.select(dates.stamp_yyyymmddhhmmss(F.col("b")).alias("s14"), dates.epoch_millis(F.col("b")).alias("ms"),
                    dates.days_ago_stamp(F.col("b"), 1).alias("ago"),
                    dates.clock_text(dates.elapsed_seconds(F.col("b"), F.col("e"))).alias("d")).collect()
    assert [r["s14"] for r in got] == ["20240301000005", "20240301235959", "19691231235959"]
    assert got[2]["ms"] == -500
    assert got[0]["ago"] == "20240229000000"
    assert [r["d"] for r in got[:2]] == ["01:00:00", "23:59:54"]


def test_length_sql_function(spark):
    text.register_length_function(spark, "len16")
    row = spark.sql("SELECT len16('a\U0001F600') AS a, len16(NULL) AS b, len16(123) AS c").first()
    assert (row["a"], row["b"], row["c"]) == (3, 0, 3)


def test_density_cells_are_prefixes_of_ping_geohashes(spark, small_dir):
    from tessera.plans import pings

    full = {r["geohash"][:5] for r in pings.ping_geohash(spark, small_dir).collect() if r["geohash"]}
    cells = {r["cell"] for r in pings.ping_density(spark, small_dir).collect()}
    assert cells == full
