"""As-of join and statistics against brute-force pandas/numpy computations on rows built here."""

import math

import numpy as np
import pandas as pd
import pytest

from tessera.operators import asof, cleaning, stats
from tessera.plans.cells import ASOF_SCHEMA

LEFT = [(1, 10, 1.0), (2, 10, 2.0), (3, 10, None), (3, 10, None), (1, 20, 5.0), (5, 20, 2.0), (5, 30, 1.0)]
RIGHT = [(10, 1, 100, "b1", 1.5), (10, 3, 101, "b2", None), (10, 3, 102, "b3", 2.5),
         (10, 0, 99, "b0", 9.0), (20, 2, 103, "b4", None)]


def _frames(spark):
    left = spark.createDataFrame(LEFT, "day long, cell_id long, load_pct double")
    right = spark.createDataFrame(RIGHT, "cell_id long, settings_day long, version long, band string, tilt double")
    return left, right


def _brute(left, right):
    out = []
    for day, cell, load in left:
        cands = [r for r in right if r[0] == cell and r[1] <= day]
        if cands:
            r = max(cands, key=lambda r: (r[1], r[2]))
            out.append((day, cell, load, r[1], r[2], r[3], r[4]))
        else:
            out.append((day, cell, load, None, None, None, None))
    return sorted(out, key=repr)


COLS = ["settings_day", "version", "band", "tilt"]


def test_asof_native_matches_brute_force(spark):
    left, right = _frames(spark)
    got = asof.asof_join(left, right, "cell_id", "day", "settings_day", "version", COLS)
    assert sorted(map(tuple, got.select(*ASOF_SCHEMA.fieldNames()).collect()), key=repr) == _brute(LEFT, RIGHT)


def test_asof_cogrouped_matches_brute_force(spark):
    left, right = _frames(spark)
    got = asof.asof_join_cogrouped(left, right, "cell_id", "day", "settings_day", "version", COLS, ASOF_SCHEMA, bucket_width=100)
    assert sorted(map(tuple, got.collect()), key=repr) == _brute(LEFT, RIGHT)


@pytest.mark.parametrize("width", [1, 2, 7, 1000])
def test_asof_bucketed_matches_brute_force(spark, width):
    left, right = _frames(spark)
    got = asof.asof_join(left, right, "cell_id", "day", "settings_day", "version", COLS, bucket_width=width)
    assert sorted(map(tuple, got.select(*ASOF_SCHEMA.fieldNames()).collect()), key=repr) == _brute(LEFT, RIGHT)


def test_asof_never_fills_a_null_from_an_older_row(spark):
    left, right = _frames(spark)
    got = asof.asof_join(left, right, "cell_id", "day", "settings_day", "version", COLS)
    row = [r for r in got.collect() if r["day"] == 3][0]
    assert row["version"] == 102 and row["tilt"] == 2.5
    row = [r for r in got.collect() if r["day"] == 5 and r["cell_id"] == 20][0]
    assert row["version"] == 103 and row["tilt"] is None


def test_asof_plan_has_no_cartesian_product(spark):
    left, right = _frames(spark)
    plan = asof.asof_join(left, right, "cell_id", "day", "settings_day", "version", COLS)._jdf \
        .queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.fixture
def values(spark):
    rng = np.random.default_rng(7)
    a = np.concatenate([rng.normal(size=300), np.full(40, 1.25), [np.nan] * 5])
    b = np.concatenate([rng.integers(0, 5, size=340).astype(float), [None] * 5])
    pdf = pd.DataFrame({"a": a, "b": b})
    return spark.createDataFrame(pdf), pdf


def test_exact_quantiles_match_numpy(spark, values):
    df, pdf = values
    got = {(r["metric"], r["probability"]): r["value"] for r in stats.exact_quantiles(df, ["a", "b"]).collect()}
    for col in ("a", "b"):
        clean = pd.to_numeric(pdf[col], errors="coerce").dropna().to_numpy(dtype=float)
        for q in (0.25, 0.5, 0.75):
            assert math.isclose(got[(col, q)], float(np.quantile(clean, q, method="linear")), rel_tol=1e-12, abs_tol=1e-12)


def test_exact_quantiles_with_small_brackets(spark, values):
    df, pdf = values
    got = {(r["metric"], r["probability"]): r["value"]
           for r in stats.exact_quantiles(df, ["a"], bracket_rows=10).collect()}
    clean = pdf["a"].dropna().to_numpy()
    for q in (0.25, 0.5, 0.75):
        assert math.isclose(got[("a", q)], float(np.quantile(clean, q)), rel_tol=1e-12)


def test_approx_quartiles_rank_error(spark, values):
    df, pdf = values
    for r in stats.approx_quartiles(df, ["a", "b"]).collect():
        clean = np.sort(pd.to_numeric(pdf[r["metric"]], errors="coerce").dropna().to_numpy(dtype=float))
        n = len(clean)
        assert r["count"] == n
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            positions = np.nonzero(clean == v)[0] + 1
            assert len(positions) and min(abs(positions - q * n)) <= 0.01 * n + 1


def test_describe_skips_nan_and_null(spark, values):
    df, pdf = values
    got = {r["metric"]: r for r in stats.describe(df, ["a", "b"]).collect()}
    clean = pdf["a"].dropna()
    assert got["a"]["count"] == len(clean)
    assert math.isclose(got["a"]["stddev"], clean.std(ddof=1), rel_tol=1e-9)


def test_describe_single_value_has_no_spread(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    row = stats.describe(df, ["x"]).first()
    assert row["count"] == 1 and row["stddev"] is None and row["mean"] == 1.0


def test_demean_sums_to_zero_per_group(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 3.0), (1, None), (2, float("nan")), (2, 4.0)], "k long, v double")
    df = df.select("k", cleaning.nan_as_null("v").alias("v"))
    got = stats.demean(df, "k", "v", "dev").collect()
    assert sorted(r["dev"] for r in got if r["dev"] is not None) == [-1.0, 0.0, 1.0]


def test_fill_and_drop_missing(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, None), (3, 1.0)], "k long, v double")
    assert [r["v"] for r in cleaning.fill_missing(df, 24.0).orderBy("k").collect()] == [24.0, 24.0, 1.0]
    assert [r["k"] for r in cleaning.drop_missing(df).collect()] == [3]


def test_exact_quantiles_with_heavy_duplicates(spark):
    values = [1.0] * 300 + [2.0] * 300 + [3.0, 4.0]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    got = {r["probability"]: r["value"] for r in stats.exact_quantiles(df, ["a"], bracket_rows=5).collect()}
    for q in (0.25, 0.5, 0.75):
        assert got[q] == float(np.quantile(np.array(values), q))


def test_exact_quantiles_hold_their_rank_with_a_poor_sketch(spark):
    # Two values hold nearly all rows, and many different ones lie between them and beyond.
    values = [0.0] * 400 + [10.0] * 395 + [1 + i / 100 for i in range(300)] + [20.0 + i for i in range(40)]
    df = spark.createDataFrame([(v, None) for v in values], "a double, b double").repartition(4)
    shares = (0.25, 0.355, 0.5, 0.98, 1.0)
    got = {r["probability"]: r["value"] for r in stats.exact_quantiles(df, ["a", "b"], shares, bracket_rows=30, grid=20, accuracy=20).collect()}
    assert set(got) == set(shares)
    for q in shares:
        assert math.isclose(got[q], float(np.quantile(np.array(values), q)), rel_tol=1e-12), q
