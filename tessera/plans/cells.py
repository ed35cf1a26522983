"""Radio-cell jobs over ``cell_stats`` (daily statistics per cell) and ``cell_settings``
(configuration versions per cell).

Missing means NULL or NaN throughout; statistics skip missing values and outputs show NaN as
NULL unless a job says it keeps rows unchanged.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tessera.operators import asof, cleaning, frames, stats
from tessera.session import read_table, work_dir
from tessera.sources import files

METRICS = ["calls", "drops", "up_mb", "down_mb", "load_pct"]


def cell_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "cell_stats")


def cell_settings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "cell_settings")


def cell_missing_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily statistics whose load value is missing, unchanged."""
    return cleaning.rows_with_missing(cell_stats(spark, sf_dir), "load_pct")


CALENDAR = ("20240301", "20240331")


def cell_reindex(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each cell's series on the fixed March calendar; absent days become empty rows."""
    df = cleaning.nans_as_nulls(cell_stats(spark, sf_dir), METRICS)
    out = cleaning.reindex(df, "cell_id", "day", cleaning.day_labels(*CALENDAR), within=tuple(map(int, CALENDAR)))
    return out.select("cell_id", "day", *METRICS)


def cell_assign_range(spark: SparkSession, sf_dir: str, lo: int = 20240301, hi: int = 20240302,
                      value: float = 1.0) -> DataFrame:
    """New column ``e`` = 1.0 on days lo..hi (inclusive), NULL elsewhere."""
    df = cell_stats(spark, sf_dir).select("day", "cell_id", cleaning.nan_as_null("load_pct").alias("load_pct"))
    return cleaning.assign_range(df, "day", lo, hi, "e", float(value))


def cell_date_range(spark: SparkSession, sf_dir: str, periods: int = 6) -> DataFrame:
    """Six consecutive dates per cell, from its first statistics day."""
    return cleaning.date_runs(cell_stats(spark, sf_dir), "cell_id", "day", periods)


def cell_group_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per cell, the sum of each statistic's non-missing values (0.0 when none)."""
    return stats.group_sums(cell_stats(spark, sf_dir), ["cell_id"], METRICS)


def cell_indexed_frame_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The per-cell sums written with the pandas-style API on the distributed table.

    ``pandas_api`` keeps the table distributed (an attached default index is avoided by naming
    the label column), ``groupby().sum()`` runs as a Spark aggregation, and ``to_spark`` turns the
    row labels back into the ``cell_id`` column.
    """
    df = cleaning.nans_as_nulls(cell_stats(spark, sf_dir).select("cell_id", *METRICS), METRICS)
    psdf = df.pandas_api()
    summed = psdf.groupby("cell_id").sum()
    out = summed.to_spark(index_col="cell_id")
    return out.select("cell_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in METRICS])


def cell_group_avg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day, the mean of each statistic over all cells."""
    return stats.group_means(cell_stats(spark, sf_dir), ["day"], METRICS)


def settings_group_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Largest antenna tilt per frequency band."""
    return stats.group_max(cell_settings(spark, sf_dir), "band", "tilt", "max_tilt")


def settings_transpose(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-band settings summary turned around: statistics as rows, bands as columns."""
    summary = cell_settings(spark, sf_dir).groupBy("band").agg(
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct("cell_id").alias("cells"),
        F.min("tilt").alias("min_tilt"),
        F.max("tilt").alias("max_tilt"),
        F.avg("tilt").alias("mean_tilt"),
    )
    return frames.transpose_summary(summary, "band", ["versions", "cells", "min_tilt", "max_tilt", "mean_tilt"])


def cell_distinct_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The distinct days present in the statistics."""
    return cell_stats(spark, sf_dir).select("day").distinct()


def settings_latest_versions(spark: SparkSession, sf_dir: str, n: int = 100) -> DataFrame:
    """The 100 settings with the highest version, numbered from 1."""
    return frames.top_with_position(cell_settings(spark, sf_dir), n, [F.col("version").desc()],
                                    ["version", "cell_id", "day", "band", "tilt"])


def settings_max_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The highest settings version."""
    return cell_settings(spark, sf_dir).agg(F.max("version").alias("max_version"))


ASOF_SCHEMA = StructType([
    StructField("day", LongType()), StructField("cell_id", LongType()), StructField("load_pct", DoubleType()),
    StructField("settings_day", LongType()), StructField("version", LongType()),
    StructField("band", StringType()), StructField("tilt", DoubleType()),
])


def _asof_inputs(spark: SparkSession, sf_dir: str):
    left = cell_stats(spark, sf_dir).select("day", "cell_id", cleaning.nan_as_null("load_pct").alias("load_pct"))
    right = cell_settings(spark, sf_dir).select(
        "cell_id", F.col("day").alias("settings_day"), "version", "band", "tilt")
    return left, right


def cell_asof_settings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each daily statistic with the cell setting in effect that day (latest at or before it)."""
    left, right = _asof_inputs(spark, sf_dir)
    # Days are yyyyMMdd numbers, so a bucket width of 100 groups them by month.
    return asof.asof_join(left, right, "cell_id", "day", "settings_day", "version",
                          ["settings_day", "version", "band", "tilt"], bucket_width=100)


def cell_asof_cogrouped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The same as-of join computed by a pandas function over both tables' groups of a cell and month."""
    left, right = _asof_inputs(spark, sf_dir)
    return asof.asof_join_cogrouped(left, right, "cell_id", "day", "settings_day", "version",
                                    ["settings_day", "version", "band", "tilt"], ASOF_SCHEMA, bucket_width=100)


def cell_settings_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validity interval of every effective cell setting: from its day up to (not including) the
    next setting's day, open-ended for the newest. Among versions sharing a day the greatest wins.
    This is the interval table the as-of join reads."""
    right = cell_settings(spark, sf_dir)
    return asof.validity_intervals(right, "cell_id", "day", "version", ["band", "tilt"]).select(
        "cell_id", F.col("from_time").alias("from_day"), F.col("to_time").alias("to_day"), "version", "band", "tilt")


def setting_effects(stats: DataFrame, settings: DataFrame) -> DataFrame:
    """Dropped-call rate under every setting of a cell, next to the rate under the setting before.

    A setting is in force from its day to the cell's next one; one without usable statistics has a NULL
    rate. Settings and daily statistics are merged by day within each cell, which has one row per day.
    """
    finite = lambda c: F.abs(F.col(c)) < float("inf")  # also false for NULL and NaN
    days = stats.where(finite("calls") & finite("drops")).groupBy("cell_id", "day").agg(F.max(F.struct("calls", "drops")).alias("s"))
    kept = settings.groupBy("cell_id", "day").agg(F.max(F.struct("version", "band", "tilt")).alias("setting"))
    both = kept.withColumn("from_day", F.col("day")).unionByName(days, allowMissingColumns=True)
    order = Window.partitionBy("cell_id").orderBy("day", F.col("from_day").isNull())
    both = both.withColumn("from_day", F.last("from_day", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    calls = F.sum("s.calls")
    rates = both.where("from_day is not null").groupBy("cell_id", "from_day").agg(
        F.max("setting").alias("setting"), F.count("s").alias("days"), F.when(calls != 0, F.sum("s.drops") / calls).alias("drop_rate"))
    before = F.lag("drop_rate").over(Window.partitionBy("cell_id").orderBy("from_day"))
    return rates.select("cell_id", "from_day", "setting.*", "days", "drop_rate", before.alias("previous_drop_rate"))


def cell_setting_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each new antenna setting did to a cell's dropped calls."""
    return setting_effects(cell_stats(spark, sf_dir), cell_settings(spark, sf_dir))


def load_scores(stats: DataFrame, days: int = 7, least: int = 3) -> DataFrame:
    """How far each cell's load lies from its own mean of the ``days`` days before, in standard deviations.

    Missing days are not replaced by older ones. Rows without a finite load or a real date are left out.
    """
    date = F.try_to_timestamp(F.lpad(F.col("day").cast("string"), 8, "0"), F.lit("yyyyMMdd")).cast("date")
    real = (F.abs("load_pct") < float("inf")) & F.col("day").between(1_01_01, 9999_12_31)
    loads = stats.where(real).groupBy("cell_id", "day").agg(F.max("load_pct").alias("load_pct"))
    loads = loads.withColumn("number", F.unix_date(date)).where("number is not null")
    before = Window.partitionBy("cell_id").orderBy("number").rangeBetween(-days, -1)
    spread = F.when((F.count("load_pct").over(before) >= least) & (F.min("load_pct").over(before) < F.max("load_pct").over(before)), F.stddev("load_pct").over(before))
    mean = F.avg("load_pct").over(before)
    return loads.select("cell_id", "day", "load_pct", F.count("load_pct").over(before).alias("baseline_days"), mean.alias("baseline_mean"),
                        ((F.col("load_pct") - mean) / spread).alias("score"))


def cell_load_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days on which a cell's load is unusual for that cell, to find faults early."""
    return load_scores(cell_stats(spark, sf_dir))


def cell_demean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each day's load minus the mean load of its cell."""
    df = cell_stats(spark, sf_dir).select("day", "cell_id", cleaning.nan_as_null("load_pct").alias("load_pct"))
    return stats.demean(df, "cell_id", "load_pct", "load_dev").select("day", "cell_id", "load_pct", "load_dev")


DEMEAN_SCHEMA = StructType([
    StructField("day", LongType()), StructField("cell_id", LongType()),
    StructField("load_pct", DoubleType()), StructField("load_dev", DoubleType()),
])


def _demean_group(pdf):
    """Subtract the cell's mean load, which every row carries, from each row of the group."""
    out = pdf[["day", "cell_id", "load_pct"]].copy()
    out["load_pct"] = out["load_pct"].astype("float64")
    out["load_dev"] = out["load_pct"] - pdf["mean"].astype("float64")
    return out


def cell_demean_grouped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The per-cell demeaning as a function applied to groups of rows.

    A group is one cell's month, so a cell with very many rows is spread over tasks.
    """
    df = cell_stats(spark, sf_dir).select("day", "cell_id", cleaning.nan_as_null("load_pct").alias("load_pct"))
    means = df.groupBy("cell_id").agg(F.avg("load_pct").alias("mean"))
    month = F.floor(F.col("day") / 100).alias("month")
    return df.join(means, "cell_id").groupBy("cell_id", month).applyInPandas(_demean_group, DEMEAN_SCHEMA)


def cell_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mean of every statistic over the whole table."""
    return stats.column_means(cell_stats(spark, sf_dir), METRICS)


def cell_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """count, mean, sample standard deviation, min and max per statistic, as numbers."""
    return stats.describe(cell_stats(spark, sf_dir), METRICS)


def cell_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact quartiles with count, mean, spread and extremes, one row per statistic."""
    return stats.quartile_summary(cell_stats(spark, sf_dir), METRICS)


def cell_quartiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate quartiles (rank error well below 1%) for very large tables."""
    return stats.approx_quartiles(cell_stats(spark, sf_dir), METRICS, accuracy=10_000)


def cell_drop_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics rows with no missing value in any column."""
    return cleaning.drop_missing(cell_stats(spark, sf_dir))


def cell_fill_missing(spark: SparkSession, sf_dir: str, value: float = 24.0) -> DataFrame:
    """Every missing statistic replaced by 24.0."""
    return cleaning.fill_missing(cell_stats(spark, sf_dir), value, METRICS)


def cell_stats_rename(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All columns renamed by position."""
    return frames.rename_all(cell_stats(spark, sf_dir),
                             ["stat_day", "cell", "n_calls", "n_drops", "mb_up", "mb_down", "load"])


def cell_stats_parquet_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the statistics as Parquet and read them back."""
    out = work_dir(spark, "cell-stats-parquet")
    files.write_parquet(cell_stats(spark, sf_dir), out)
    return spark.read.parquet(out)


def cell_pings_orc_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the location pings as ORC and read them back."""
    out = work_dir(spark, "cell-pings-orc")
    files.write_orc(read_table(spark, sf_dir, "cell_pings"), out)
    return spark.read.orc(out)


TYPED_SCHEMA = StructType([
    StructField("a", LongType()), StructField("b", DoubleType()), StructField("c", StringType()),
    StructField("d", DateType()), StructField("e", TimestampType()),
])


def _settings_tuple(row):
    day = dt.datetime.strptime(str(row["day"]), "%Y%m%d").date()
    midnight = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return (row["version"], row["tilt"], row["band"], day, midnight)


def typed_rows_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a typed table from Python tuples with a declared five-type schema.

    The tuples are made on the executors, a batch of the settings table at a time.
    """
    def build(batches):
        schema = pa.schema([("a", pa.int64()), ("b", pa.float64()), ("c", pa.string()), ("d", pa.date32()),
                            ("e", pa.timestamp("us", "UTC"))])
        for batch in batches:
            tuples = [_settings_tuple(row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([t[i] for t in tuples], f.type) for i, f in enumerate(schema)], schema=schema)

    return cell_settings(spark, sf_dir).mapInArrow(build, TYPED_SCHEMA)


# Reference SQL (DuckDB dialect) over views cell_stats and cell_settings.
def _isnan(c: str) -> str:
    # Tested on the text form: DuckDB folds isnan() to false when a file's statistics omit NaN.
    return f"(lower(CAST({c} AS VARCHAR)) LIKE '%nan%')"


def _nn(c: str) -> str:
    return f"(CASE WHEN {_isnan(c)} THEN NULL ELSE {c} END)"


CELL_MISSING_LOAD_SQL = f"SELECT * FROM cell_stats WHERE load_pct IS NULL OR {_isnan('load_pct')}"
CELL_REINDEX_SQL = f"""
WITH cal AS (SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS day
             FROM generate_series(DATE '2024-03-01', DATE '2024-03-31', INTERVAL 1 DAY) t(d)),
cells AS (SELECT DISTINCT cell_id FROM cell_stats),
vals AS (SELECT DISTINCT day, cell_id, {", ".join(f"{_nn(c)} AS {c}" for c in METRICS)} FROM cell_stats)
SELECT c.cell_id, cal.day, {", ".join(f"v.{c}" for c in METRICS)}
FROM cells c CROSS JOIN cal LEFT JOIN vals v ON v.cell_id = c.cell_id AND v.day = cal.day
"""
CELL_ASSIGN_RANGE_SQL = f"""
SELECT day, cell_id, {_nn("load_pct")} AS load_pct,
       CASE WHEN day BETWEEN 20240301 AND 20240302 THEN 1.0 END AS e FROM cell_stats"""
CELL_DATE_RANGE_SQL = """
SELECT cell_id, CAST(strptime(CAST(MIN(day) AS VARCHAR), '%Y%m%d') AS DATE) + CAST(i AS INTEGER) AS day
FROM cell_stats, range(6) r(i) GROUP BY cell_id, i"""
CELL_GROUP_SUM_SQL = f"""
SELECT cell_id, {", ".join(f"COALESCE(SUM({_nn(c)}), 0.0) AS {c}" for c in METRICS)}
FROM cell_stats GROUP BY cell_id"""
CELL_INDEXED_FRAME_SUM_SQL = CELL_GROUP_SUM_SQL
CELL_GROUP_AVG_SQL = f"""
SELECT day, {", ".join(f"AVG({_nn(c)}) AS {c}" for c in METRICS)} FROM cell_stats GROUP BY day"""
SETTINGS_GROUP_MAX_SQL = "SELECT band, MAX(tilt) AS max_tilt FROM cell_settings GROUP BY band"
CELL_DISTINCT_DAYS_SQL = "SELECT DISTINCT day FROM cell_stats"
SETTINGS_LATEST_VERSIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY version DESC) AS INTEGER) AS position, version, cell_id, day, band, tilt
FROM cell_settings ORDER BY version DESC LIMIT 100"""
SETTINGS_MAX_VERSION_SQL = "SELECT MAX(version) AS max_version FROM cell_settings"
CELL_ASOF_SETTINGS_SQL = f"""
WITH s AS (SELECT day, cell_id, {_nn("load_pct")} AS load_pct FROM cell_stats),
t AS (SELECT cell_id, day AS settings_day, version, band, tilt FROM (
        SELECT *, row_number() OVER (PARTITION BY cell_id, day ORDER BY version DESC) AS rn FROM cell_settings)
      WHERE rn = 1)
SELECT s.day, s.cell_id, s.load_pct, t.settings_day, t.version, t.band, t.tilt
FROM s ASOF LEFT JOIN t ON s.cell_id = t.cell_id AND s.day >= t.settings_day"""
CELL_ASOF_COGROUPED_SQL = CELL_ASOF_SETTINGS_SQL
CELL_SETTINGS_HISTORY_SQL = """
SELECT cell_id, day AS from_day, lead(day) OVER (PARTITION BY cell_id ORDER BY day) AS to_day, version, band, tilt
FROM (SELECT *, row_number() OVER (PARTITION BY cell_id, day ORDER BY version DESC) AS rn FROM cell_settings)
WHERE rn = 1"""
CELL_SETTING_EFFECT_SQL = """
WITH k AS (SELECT *, lead(day) OVER (PARTITION BY cell_id ORDER BY day) AS until
           FROM (SELECT *, row_number() OVER (PARTITION BY cell_id, day ORDER BY version DESC) AS rn FROM cell_settings) WHERE rn = 1),
d AS (SELECT DISTINCT cell_id, day, calls, drops FROM cell_stats WHERE isfinite(calls) AND isfinite(drops)),
r AS (SELECT k.cell_id, k.day AS from_day, any_value(k.version) AS version, any_value(k.band) AS band, any_value(k.tilt) AS tilt,
             COUNT(d.day) AS days, CASE WHEN SUM(calls) <> 0 THEN SUM(drops) / SUM(calls) END AS drop_rate
      FROM k LEFT JOIN d ON k.cell_id = d.cell_id AND d.day >= k.day AND (until IS NULL OR d.day < until) GROUP BY k.cell_id, k.day)
SELECT *, lag(drop_rate) OVER (PARTITION BY cell_id ORDER BY from_day) AS previous_drop_rate FROM r"""
CELL_LOAD_SCORES_SQL = """
WITH d AS (SELECT DISTINCT cell_id, day, load_pct, CAST(try_strptime(CAST(day AS VARCHAR), '%Y%m%d') AS DATE) AS date
           FROM cell_stats WHERE isfinite(load_pct)),
b AS (SELECT a.cell_id, a.day, any_value(a.load_pct) AS load_pct, COUNT(p.day) AS n, AVG(p.load_pct) AS mean,
             CASE WHEN COUNT(p.day) >= 3 AND MIN(p.load_pct) < MAX(p.load_pct) THEN stddev_samp(p.load_pct) END AS spread
      FROM d a LEFT JOIN d p ON a.cell_id = p.cell_id AND p.date BETWEEN a.date - 7 AND a.date - 1
      WHERE a.date IS NOT NULL GROUP BY a.cell_id, a.day)
SELECT cell_id, day, load_pct, n AS baseline_days, mean AS baseline_mean, (load_pct - mean) / spread AS score FROM b"""
CELL_DEMEAN_SQL = f"""
SELECT day, cell_id, {_nn("load_pct")} AS load_pct,
       {_nn("load_pct")} - AVG({_nn("load_pct")}) OVER (PARTITION BY cell_id) AS load_dev FROM cell_stats"""
CELL_DEMEAN_GROUPED_SQL = CELL_DEMEAN_SQL
CELL_MEANS_SQL = f"SELECT {', '.join(f'AVG({_nn(c)}) AS {c}' for c in METRICS)} FROM cell_stats"
CELL_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS metric, COUNT({_nn(c)}) AS count, AVG({_nn(c)}) AS mean,
       CASE WHEN COUNT({_nn(c)}) >= 2 THEN STDDEV_SAMP({_nn(c)}) END AS stddev,
       MIN({_nn(c)}) AS min, MAX({_nn(c)}) AS max FROM cell_stats""" for c in METRICS)
CELL_QUARTILES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS metric, COUNT({_nn(c)}) AS count, AVG({_nn(c)}) AS mean,
       CASE WHEN COUNT({_nn(c)}) >= 2 THEN STDDEV_SAMP({_nn(c)}) END AS stddev, MIN({_nn(c)}) AS min,
       quantile_cont({_nn(c)}, 0.25) AS p25, quantile_cont({_nn(c)}, 0.5) AS p50,
       quantile_cont({_nn(c)}, 0.75) AS p75, MAX({_nn(c)}) AS max FROM cell_stats""" for c in METRICS)
CELL_DROP_MISSING_SQL = "SELECT * FROM cell_stats WHERE " + " AND ".join(
    ["day IS NOT NULL", "cell_id IS NOT NULL"] + [f"{c} IS NOT NULL AND NOT {_isnan(c)}" for c in METRICS])
CELL_FILL_MISSING_SQL = "SELECT day, cell_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR {_isnan(c)} THEN 24.0 ELSE {c} END AS {c}" for c in METRICS) + " FROM cell_stats"
CELL_STATS_RENAME_SQL = """
SELECT day AS stat_day, cell_id AS cell, calls AS n_calls, drops AS n_drops, up_mb AS mb_up,
       down_mb AS mb_down, load_pct AS load FROM cell_stats"""
CELL_STATS_PARQUET_ROUNDTRIP_SQL = "SELECT * FROM cell_stats"
CELL_PINGS_ORC_ROUNDTRIP_SQL = "SELECT * FROM cell_pings"
TYPED_ROWS_BUILD_SQL = """
SELECT version AS a, tilt AS b, band AS c, CAST(strptime(CAST(day AS VARCHAR), '%Y%m%d') AS DATE) AS d,
       CAST(strptime(CAST(day AS VARCHAR), '%Y%m%d') AS TIMESTAMPTZ) AS e FROM cell_settings"""
