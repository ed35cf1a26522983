"""Usage-log jobs over the ``flow_log`` table (one row per raw log line).

Each job takes the session and the folder holding the input tables, and returns a DataFrame.
Jobs whose output is a file (the report, the totals, the routed outputs) write it under a fresh
folder below the checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.functions.flowlog import FIELD_NAMES as FIELD_ORDER
from tessera.functions.geohash import with_geohash
from tessera.operators import slices, traffic
from tessera.plans.pings import PARSED_PINGS_SQL, geohash_sql
from tessera.session import path_exists, read_table, work_dir
from tessera.sources import files

REPORT_SCHEMA = StructType([
    StructField("subscriber", StringType()),
    StructField("up", LongType()),
    StructField("down", LongType()),
    StructField("total", LongType()),
])


def flow_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "flow_log")


def write_report(spark: SparkSession, lines: DataFrame, report_dir: str, reject_dir: str, staging_dir: str) -> None:
    """Write the report as tab-separated lines in report order, and the malformed lines apart.

    The raw log is read and parsed once into a compact staging table (numbers for good lines,
    position and text for bad ones). The report's range-partitioned sort, which samples its input
    before shuffling, and the reject output both read that table instead of the raw text; part
    files of the report follow each other in report order.
    """
    # ``seq`` tells copies of one line apart: rows equal in (total, subscriber, up) are identical,
    # so ordering them by ``seq`` changes nothing, but it lets the range partitioner split a
    # group of copies holding a large share of all lines over several tasks.
    files.write_parquet(traffic.classified(lines).withColumn("seq", F.monotonically_increasing_id()), staging_dir)
    staged = spark.read.parquet(staging_dir)
    good = staged.where(F.col("ok")).select("subscriber", "up", "down", "total", "seq")
    ordered = good.orderBy(F.col("total").desc(), F.col("subscriber").asc(), F.col("up").asc(), F.col("seq").asc())
    files.write_delimited(ordered, report_dir, REPORT_SCHEMA.fieldNames())
    files.write_parquet(staged.where(~F.col("ok")).select("source_file", "byte_offset", "line"), reject_dir)


def flow_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usage report: every well-formed line as subscriber, up, down, total; largest total first."""
    out = work_dir(spark, "flow-report")
    write_report(spark, flow_lines(spark, sf_dir), f"{out}/report", f"{out}/rejects", f"{out}/staging")
    # The staged rows still have ``seq``, which lets the sort split a large group of copies.
    staged = spark.read.parquet(f"{out}/staging").where(F.col("ok"))
    ordered = staged.orderBy(F.col("total").desc(), F.col("subscriber").asc(), F.col("up").asc(), F.col("seq").asc())
    return ordered.select(*REPORT_SCHEMA.fieldNames())


def flow_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-subscriber up, down, total and line count, also written as tab-separated text."""
    out = work_dir(spark, "flow-totals")
    totals = traffic.totals(flow_lines(spark, sf_dir))
    files.write_parquet(totals, f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    files.write_delimited(table, f"{out}/text", ["subscriber", "up", "down", "total"])
    return table


def flow_log_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed table of all eleven fields; malformed lines are quarantined with their position."""
    out = work_dir(spark, "flow-log-load")
    parsed = traffic.parse_log_with_rejects(flow_lines(spark, sf_dir))
    # One pass: typed rows land in valid=true, the quarantine (position and text) in valid=false.
    files.write_parquet(parsed, out, partition_by=["valid"])
    typed = spark.read.schema(parsed.schema).parquet(out).where("valid")
    return typed.select("source_file", "byte_offset", *[c for c in FIELD_ORDER])


def flow_reject_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line the report cannot parse, with source file and byte offset."""
    return traffic.rejected_lines(flow_lines(spark, sf_dir))


ROUTE_COUNT = 6


def flow_route_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route records to six outputs by subscriber number modulo 6, one text folder per route.

    ``partitionBy`` lets every task write its own slice of each route, so a route holding most
    records is still written in parallel; routes without records get an empty folder.
    """
    out = work_dir(spark, "flow-routes")
    routed = traffic.with_route(traffic.usage_records(flow_lines(spark, sf_dir)), ROUTE_COUNT)
    line = F.concat_ws("\t", "subscriber", F.col("up").cast("string"), F.col("down").cast("string"),
                       F.col("total").cast("string")).alias("value")
    files.write_text(routed.select("route", line), out, partition_by=["route"])
    _ensure_route_folders(spark, out, ROUTE_COUNT)
    parts = F.split("value", "\t", -1)
    return spark.read.option("lineSep", "\n").text(out).select(
        F.col("route").cast("int").alias("route"),
        F.get(parts, 0).alias("subscriber"),
        F.get(parts, 1).cast("bigint").alias("up"),
        F.get(parts, 2).cast("bigint").alias("down"),
        F.get(parts, 3).cast("bigint").alias("total"),
    )


def _ensure_route_folders(spark: SparkSession, out: str, count: int) -> None:
    """Create an empty output for every route that received no record."""
    schema = StructType([StructField("value", StringType())])
    for route in range(count):
        path = f"{out}/route={route}"
        if not path_exists(spark, path):
            spark.createDataFrame([], schema).write.text(path)


def flow_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes per UTC event day and subscriber; late lines count on their own day."""
    return traffic.daily_totals(flow_lines(spark, sf_dir))


def flow_category_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and lines per content category and UTC event day."""
    return traffic.category_usage(flow_lines(spark, sf_dir))


def flow_hourly_peaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Busiest UTC hour per subscriber and day (lines with a readable time only)."""
    return traffic.hourly_peaks(flow_lines(spark, sf_dir))


def flow_top_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten subscribers with the largest total bytes."""
    return traffic.top_subscribers(flow_lines(spark, sf_dir), 10)


def flow_status_recode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines per status label: 200 and 206 pass through, anything else is Error."""
    return traffic.status_counts(flow_lines(spark, sf_dir), ("200", "206"))


def flow_line_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of log lines and whether there are any."""
    return traffic.line_count(flow_lines(spark, sf_dir))


def flow_session_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Longest pause between a subscriber's consecutive usage lines, per day on which it begins.

    Long pauses of subscribers who are usually online point to dropped sessions.
    """
    return slices.longest_gaps(traffic.timed_records(flow_lines(spark, sf_dir)), "subscriber")


def flow_usage_map(spark: SparkSession, sf_dir: str, precision: int = 5) -> DataFrame:
    """Bytes, lines and subscribers per geohash cell and day, for planning where capacity is needed.

    Each line counts in the cell of its subscriber's latest ping; '' if that is unknown.
    """
    usage = traffic.timed_records(flow_lines(spark, sf_dir)).withColumn("at", F.col("ms") * 1000)
    pings = with_geohash(read_table(spark, sf_dir, "cell_pings"), "lat", "lon", "cell", precision).select(
        "subscriber", F.unix_micros("ts").alias("at"), F.col("ping_id").alias("sighting"), F.coalesce("cell", F.lit("")).alias("place"))
    return slices.usage_by_place(usage, pings).withColumnRenamed("place", "cell")


def flow_delivery_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines, repeated lines and missing bytes of every delivered log file, to ask for lost parts again."""
    return slices.file_coverage(flow_lines(spark, sf_dir))


# Reference SQL (DuckDB dialect) for the usage-log jobs, over a view named flow_log.
_WELL_FORMED = """
  WITH p AS (
    SELECT source_file, byte_offset, line,
           string_split(regexp_replace(line, '[\\t\\r]+$', ''), chr(9)) AS f
    FROM flow_log),
  w AS (
    SELECT *, f[2] AS subscriber,
           CASE WHEN regexp_full_match(f[9], '[0-9]+') THEN TRY_CAST(f[9] AS HUGEINT) END AS up_h,
           CASE WHEN regexp_full_match(f[10], '[0-9]+') THEN TRY_CAST(f[10] AS HUGEINT) END AS down_h
    FROM p),
  g AS (
    SELECT *, (len(f) = 11 AND subscriber <> '' AND up_h < 4611686018427387904
               AND down_h < 4611686018427387904) AS ok
    FROM w)
"""

FLOW_REPORT_SQL = _WELL_FORMED + """
SELECT subscriber, CAST(up_h AS BIGINT) AS up, CAST(down_h AS BIGINT) AS down,
       CAST(up_h + down_h AS BIGINT) AS total
FROM g WHERE ok IS TRUE
ORDER BY total DESC, subscriber, up
"""

FLOW_TOTALS_SQL = _WELL_FORMED + """
SELECT subscriber, CAST(SUM(up_h) AS BIGINT) AS up, CAST(SUM(down_h) AS BIGINT) AS down,
       CAST(SUM(up_h) + SUM(down_h) AS BIGINT) AS total, COUNT(*) AS lines
FROM g WHERE ok IS TRUE GROUP BY subscriber
"""

FLOW_REJECT_LINES_SQL = _WELL_FORMED + """
SELECT source_file, byte_offset, line FROM g WHERE ok IS NOT TRUE
"""

FLOW_DAILY_TOTALS_SQL = _WELL_FORMED + """
SELECT CASE WHEN regexp_full_match(trim(f[1], ' '), '[0-9]+')
            THEN CAST(make_timestamp(CAST(trim(f[1], ' ') AS BIGINT) * 1000) AS DATE) END AS day,
       subscriber, CAST(SUM(up_h) AS BIGINT) AS up, CAST(SUM(down_h) AS BIGINT) AS down,
       CAST(SUM(up_h) + SUM(down_h) AS BIGINT) AS total, COUNT(*) AS lines
FROM g WHERE ok IS TRUE GROUP BY ALL
"""

FLOW_TOP_SUBSCRIBERS_SQL = _WELL_FORMED + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, subscriber) AS INTEGER) AS rank, subscriber, total
FROM (SELECT subscriber, CAST(SUM(up_h) + SUM(down_h) AS BIGINT) AS total
      FROM g WHERE ok IS TRUE GROUP BY subscriber)
ORDER BY total DESC, subscriber LIMIT 10
"""

FLOW_STATUS_RECODE_SQL = _WELL_FORMED + """
SELECT CASE WHEN f[11] IN ('200', '206') THEN f[11] ELSE 'Error' END AS status_label, COUNT(*) AS lines
FROM g WHERE ok IS TRUE GROUP BY 1
"""

def _num(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


FLOW_LOG_LOAD_SQL = _WELL_FORMED + f"""
SELECT source_file, byte_offset, {_num("trim(f[1], ' ')")} AS epoch_ms, f[2] AS subscriber,
       f[3] AS access_point, f[4] AS ip, NULLIF(f[5], '') AS host, NULLIF(f[6], '') AS category,
       {_num("f[7]")} AS up_packets, {_num("f[8]")} AS down_packets, CAST(up_h AS BIGINT) AS up,
       CAST(down_h AS BIGINT) AS down, TRY_CAST({_num("f[11]")} AS INTEGER) AS status
FROM g WHERE ok IS TRUE
"""

FLOW_CATEGORY_USAGE_SQL = _WELL_FORMED + """
SELECT CASE WHEN regexp_full_match(trim(f[1], ' '), '[0-9]+')
            THEN CAST(make_timestamp(CAST(trim(f[1], ' ') AS BIGINT) * 1000) AS DATE) END AS day,
       f[6] AS category, CAST(SUM(up_h) AS BIGINT) AS up, CAST(SUM(down_h) AS BIGINT) AS down,
       CAST(SUM(up_h) + SUM(down_h) AS BIGINT) AS total, COUNT(*) AS lines
FROM g WHERE ok IS TRUE GROUP BY ALL
"""

FLOW_HOURLY_PEAKS_SQL = _WELL_FORMED + """
, h AS (
  SELECT CAST(make_timestamp(CAST(trim(f[1], ' ') AS BIGINT) * 1000) AS DATE) AS day,
         CAST(((CAST(trim(f[1], ' ') AS BIGINT) // 3600000) % 24) AS INTEGER) AS hour,
         subscriber, CAST(SUM(up_h + down_h) AS BIGINT) AS total
  FROM g WHERE ok IS TRUE AND regexp_full_match(trim(f[1], ' '), '[0-9]+') GROUP BY ALL)
SELECT day, subscriber, hour, total FROM (
  SELECT *, row_number() OVER (PARTITION BY day, subscriber ORDER BY total DESC, hour) AS rn FROM h)
WHERE rn = 1
"""

_TIMED = _WELL_FORMED + """
, t AS (
  SELECT subscriber, TRY_CAST(trim(f[1], ' ') AS HUGEINT) AS ms, up_h + down_h AS total
  FROM g WHERE ok IS TRUE AND regexp_full_match(trim(f[1], ' '), '[0-9]+')),
u AS (SELECT subscriber, CAST(ms AS BIGINT) AS ms, total FROM t WHERE ms < 253402300800000)
"""

FLOW_SESSION_GAPS_SQL = _TIMED + """
, n AS (SELECT subscriber, ms, lead(ms) OVER (PARTITION BY subscriber ORDER BY ms) - ms AS gap_ms
        FROM (SELECT DISTINCT subscriber, ms FROM u)),
r AS (SELECT *, CAST(make_timestamp(ms * 1000) AS DATE) AS day FROM n WHERE gap_ms IS NOT NULL)
SELECT day, subscriber, gap_ms, make_timestamp(ms * 1000) AS gap_start FROM (
  SELECT *, row_number() OVER (PARTITION BY day, subscriber ORDER BY gap_ms DESC, ms) AS rn FROM r)
WHERE rn = 1
"""

FLOW_USAGE_MAP_SQL = _TIMED + f"""
, c AS (SELECT subscriber, epoch_us(ts) AS us, ping_id, CASE WHEN ok THEN {geohash_sql('la', 'lo', 5)} ELSE '' END AS cell
        FROM ({PARSED_PINGS_SQL} SELECT * FROM g)),
k AS (SELECT subscriber, us, arg_max(cell, ping_id) AS cell FROM c GROUP BY subscriber, us)
SELECT coalesce(k.cell, '') AS cell, CAST(make_timestamp(u.ms * 1000) AS DATE) AS day,
       CAST(SUM(u.total) AS DECIMAL(38,0)) AS total, COUNT(*) AS lines, COUNT(DISTINCT u.subscriber) AS subscribers
FROM (SELECT *, ms * 1000 AS us FROM u) u ASOF LEFT JOIN k ON u.subscriber = k.subscriber AND u.us >= k.us
GROUP BY 1, 2
"""

FLOW_DELIVERY_AUDIT_SQL = """
WITH l AS (SELECT source_file, byte_offset, COUNT(*) AS n, MAX(byte_offset + octet_length(encode(line)) + 1) AS stop
           FROM flow_log GROUP BY ALL),
h AS (SELECT *, greatest(byte_offset - coalesce(MAX(stop) OVER (PARTITION BY source_file ORDER BY byte_offset
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS hole FROM l)
SELECT source_file, COUNT(*) AS lines, CAST(SUM(n) - COUNT(*) AS BIGINT) AS copies, CAST(SUM(hole) AS BIGINT) AS missing_bytes
FROM h GROUP BY source_file
"""

FLOW_LINE_COUNT_SQL = "SELECT COUNT(*) AS lines, COUNT(*) > 0 AS non_empty FROM flow_log"

FLOW_ROUTE_PARTITIONS_SQL = _WELL_FORMED + """
SELECT CAST(CASE WHEN regexp_full_match(subscriber, '[0-9]+')
                 THEN CAST(subscriber AS HUGEINT) % 6 ELSE 0 END AS INTEGER) AS route,
       subscriber, CAST(up_h AS BIGINT) AS up, CAST(down_h AS BIGINT) AS down,
       CAST(up_h + down_h AS BIGINT) AS total
FROM g WHERE ok IS TRUE
"""
