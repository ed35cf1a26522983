"""ETL task-run jobs over ``task_runs`` (one row per run of a scheduled task).

Days and stamps are UTC. Jobs that talk to the relational database take its URL, table and
credentials as arguments; everything else reads the Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tessera.functions import dates
from tessera.operators import enums, frames, slices
from tessera.session import read_table, work_dir
from tessera.sources import catalog, files, jdbc

TASK_RUNS_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("task_name", StringType()),
    StructField("begin_time", TimestampType()),
    StructField("end_time", TimestampType()),
    StructField("status", StringType()),
    StructField("interface_time", TimestampType()),
])
COLUMNS = TASK_RUNS_SCHEMA.fieldNames()


def task_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "task_runs")


def task_runs_select(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Columns chosen and reordered: task_name, status, id."""
    return task_runs(spark, sf_dir).select("task_name", "status", "id")


def task_runs_earliest(spark: SparkSession, sf_dir: str, n: int = 100) -> DataFrame:
    """The first 100 runs by start time (ties by id), numbered from 1."""
    return frames.top_with_position(task_runs(spark, sf_dir), n, [F.col("begin_time").asc(), F.col("id").asc()],
                                    ["id", "task_name", "begin_time"])


def task_runs_head(spark: SparkSession, sf_dir: str, n: int = 10) -> DataFrame:
    """The ten runs with the smallest id."""
    return frames.head(task_runs(spark, sf_dir), n, [F.col("id").asc()])


def task_runs_tail(spark: SparkSession, sf_dir: str, n: int = 10) -> DataFrame:
    """The ten runs with the largest id, in ascending id order."""
    return frames.tail(task_runs(spark, sf_dir), n, [F.col("id").asc()], [F.col("id").desc()])


def task_name_upper(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Task names upper-cased (Unicode default mapping, no trimming)."""
    return task_runs(spark, sf_dir).select("id", F.upper("task_name").alias("name_upper"))


def backfill_days(runs: DataFrame) -> DataFrame:
    """Days of each task's period on which no run succeeded, with how often it was tried.

    Names and statuses are compared in lower case without outer spaces. A task's period runs from its
    first data day to the latest one of any task, so a task that stopped running shows up.
    """
    plain = lambda c: F.lower(F.trim(c))
    tried = runs.where("interface_time is not null").groupBy(plain("task_name").alias("task_name"), dates.utc_date(F.col("interface_time")).alias("day")).agg(
        F.count("*").alias("attempts"), F.coalesce(F.max(plain("status") == "success"), F.lit(False)).alias("done"))
    latest = tried.agg(F.max("day")).first()[0]
    period = tried.groupBy("task_name").agg(F.explode(F.sequence(F.min("day"), F.lit(latest).cast("date"))).alias("day"))
    open_days = period.join(tried, ["task_name", "day"], "left").where("done is null or not done")
    return open_days.select("task_name", "day", F.coalesce("attempts", F.lit(0)).alias("attempts"))


def task_backfill_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Data days that each scheduled task still has to process."""
    return backfill_days(task_runs(spark, sf_dir))


def task_load_peaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When each day the most task runs were in progress at once, to plan schedules and capacity.

    Retried appends repeat a run under a new id; such copies count once.
    """
    runs = task_runs(spark, sf_dir).select("task_name", F.unix_micros("begin_time").alias("begin"), F.unix_micros("end_time").alias("end")).distinct()
    return slices.concurrent_runs(runs)


def task_failed_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs whose status is exactly FAILED."""
    return task_runs(spark, sf_dir).where(F.col("status") == F.lit("FAILED"))


def task_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run time as HH:MM:SS, wrapping at 24 hours; NULL without an end time."""
    seconds = dates.elapsed_seconds(F.col("begin_time"), F.col("end_time"))
    return task_runs(spark, sf_dir).select(
        "id", F.when(seconds.isNotNull(), dates.clock_text(seconds)).alias("duration"))


def task_days_ago(spark: SparkSession, sf_dir: str, n: int = 1) -> DataFrame:
    """The UTC day n days before each run's start, as yyyyMMdd000000."""
    return task_runs(spark, sf_dir).select("id", dates.days_ago_stamp(F.col("begin_time"), n).alias("day_ago"))


def task_date_stamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each start time as yyyyMMddHHmmss, yyyyMMdd and epoch milliseconds (UTC)."""
    b = F.col("begin_time")
    return task_runs(spark, sf_dir).select(
        "id", dates.stamp_yyyymmddhhmmss(b).alias("stamp_14"), dates.stamp_yyyymmdd(b).alias("stamp_8"),
        dates.epoch_millis(b).alias("epoch_ms"))


def task_daily_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per UTC day and task: runs, successes, failures and the longest completed run in seconds."""
    t = task_runs(spark, sf_dir)
    seconds = dates.elapsed_seconds(F.col("begin_time"), F.col("end_time"))
    completed = F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("begin_time"))
    return (t.groupBy(dates.utc_date(F.col("begin_time")).alias("day"), "task_name")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count(F.when(F.col("status") == "SUCCESS", 1)).alias("succeeded"),
                 F.count(F.when(F.col("status") == "FAILED", 1)).alias("failed"),
                 F.max(F.when(completed, seconds)).alias("max_seconds")))


RUN_CONTENT = ["task_name", "begin_time", "end_time", "status", "interface_time"]


def task_retried_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs that repeat an earlier run under a new id (same task, times, status and data day).

    The first id of each distinct run is an aggregate, joined back with NULL-safe equality, so a
    run repeated many times is never sorted inside one task.
    """
    runs = task_runs(spark, sf_dir).alias("r")
    first = (task_runs(spark, sf_dir).groupBy(*RUN_CONTENT).agg(F.min("id").alias("repeats_id"))
             .select(*[F.col(c).alias(f"f_{c}") for c in RUN_CONTENT], "repeats_id"))
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"f_{c}")) for c in RUN_CONTENT]
    return (runs.join(first, cond, "inner").where(F.col("r.id") > F.col("repeats_id"))
            .select(F.col("r.id").alias("id"), F.col("r.task_name").alias("task_name"), "repeats_id"))


def task_scalar_function(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A typed function registered under a SQL name (``next_id``) and called from SQL."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION next_id(id BIGINT) RETURNS BIGINT RETURN id + 1")
    task_runs(spark, sf_dir).createOrReplaceTempView("task_runs_view")
    return spark.sql("SELECT id, next_id(id) AS next_id FROM task_runs_view")


STATUS_LABELS = {"SUCCESS": 1, "FAILED": 2, "RUNNING": 3}


def task_status_enum(spark: SparkSession, sf_dir: str, strict: bool = False) -> DataFrame:
    """Load runs into an enum status column; invalid statuses go to a reject output.

    With ``strict`` the load fails on the first invalid status instead.
    """
    out = work_dir(spark, "task-status-enum")
    t = task_runs(spark, sf_dir).select("id", "status")
    if strict:
        loaded = enums.encode_strict(t, "status", STATUS_LABELS, "status_code")
        files.write_parquet(loaded, f"{out}/table")
    else:
        valid, rejected = enums.encode(t, "status", STATUS_LABELS, "status_code")
        files.write_parquet(valid, f"{out}/table")
        files.write_parquet(rejected, f"{out}/rejects")
    stored = spark.read.parquet(f"{out}/table")
    return stored.select("id", enums.decode(F.col("status_code"), STATUS_LABELS).alias("status"), "status_code")


def task_runs_csv_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write runs as CSV with a header and read them back with the declared schema."""
    out = work_dir(spark, "task-runs-csv")
    files.write_csv(task_runs(spark, sf_dir), out)
    return files.read_csv(spark, out, TASK_RUNS_SCHEMA)


def task_runs_save_modes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write slice id%3=0 to a new folder, replace it with slice 1, append slice 2; read the folder."""
    out = work_dir(spark, "task-runs-modes")
    t = task_runs(spark, sf_dir)
    part = F.pmod(F.col("id"), F.lit(3))
    t.where(part == 0).write.mode("errorifexists").parquet(out)
    t.where(part == 1).write.mode("overwrite").parquet(out)
    t.where(part == 2).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def task_runs_catalog_load(spark: SparkSession, sf_dir: str, database: str = "ops",
                           table: str = "task_runs") -> DataFrame:
    """Create database and table by name, insert the runs through the catalog, select by name."""
    location = work_dir(spark, "catalog-task-runs")
    name = catalog.create_table_as(spark, database, table, TASK_RUNS_SCHEMA, location=location)
    catalog.insert_into(task_runs(spark, sf_dir).select(*COLUMNS), name)
    if database not in catalog.list_databases(spark):
        raise RuntimeError(f"database {database} is not listed")
    return spark.table(f"{database}.{table}")


def task_runs_text_table(spark: SparkSession, sf_dir: str, database: str = "ops",
                         table: str = "task_lines") -> DataFrame:
    """Scan a comma-delimited catalog table over tab-separated lines: whole lines land in ``id``."""
    location = work_dir(spark, "catalog-text")
    lines = task_runs(spark, sf_dir).select(F.concat_ws("\t", F.col("id").cast("string"), "task_name").alias("value"))
    files.write_text(lines, location)
    schema = StructType([StructField("id", StringType()), StructField("name", StringType())])
    name = catalog.create_text_table(spark, database, table, schema, location, sep=",")
    return spark.table(name)


# --- Relational database jobs ------------------------------------------------------------------


def task_runs_read(spark: SparkSession, url: str, table: str, **conn) -> DataFrame:
    """The whole table, read in parallel ranges of id."""
    return jdbc.read_table(spark, url, table, partition_column="id", **conn)


def task_runs_pushdown(spark: SparkSession, url: str, table: str, predicate: str = "id > 1", **conn) -> DataFrame:
    """Rows satisfying a text predicate evaluated by the database."""
    return jdbc.read_where(spark, url, table, predicate, partition_column="id", **conn)


RUNS_PER_TASK_QUERY = ('SELECT "task_name", "status", COUNT(*) AS "runs" FROM {table} '
                       'GROUP BY "task_name", "status"')


def task_runs_query(spark: SparkSession, url: str, table: str, query: str | None = None, **conn) -> DataFrame:
    """Runs per task name and status, counted inside the database.

    ``query`` replaces the standard SQL text where a database needs its own dialect.
    """
    rows = jdbc.read_query(spark, url, query or RUNS_PER_TASK_QUERY.format(table=table), **conn)
    return rows.select("task_name", "status", F.col("runs").cast("bigint").alias("runs"))


def task_runs_append(runs: DataFrame, url: str, table: str, **conn) -> None:
    """Append runs without their id in two loads (odd ids, then even ids); the database assigns ids."""
    odd = F.pmod(F.col("id"), F.lit(2)) == 1
    jdbc.append_once(runs.where(odd).select(*COLUMNS), "id", url, table, **conn)
    jdbc.append_once(runs.where(~odd).select(*COLUMNS), "id", url, table, **conn)


# Reference SQL (DuckDB dialect) over a view named task_runs (timestamps are UTC).
TASK_RUNS_SELECT_SQL = "SELECT task_name, status, id FROM task_runs"
TASK_RUNS_EARLIEST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY begin_time, id) AS INTEGER) AS position, id, task_name, begin_time
FROM task_runs ORDER BY begin_time, id LIMIT 100"""
TASK_RUNS_HEAD_SQL = "SELECT * FROM task_runs ORDER BY id LIMIT 10"
TASK_RUNS_TAIL_SQL = "SELECT * FROM (SELECT * FROM task_runs ORDER BY id DESC LIMIT 10) ORDER BY id"
TASK_NAME_UPPER_SQL = "SELECT id, upper(task_name) AS name_upper FROM task_runs"
TASK_FAILED_RUNS_SQL = "SELECT * FROM task_runs WHERE status = 'FAILED'"
_SECONDS = "CAST(floor((epoch_us(end_time) - epoch_us(begin_time)) / 1000000.0) AS BIGINT)"
TASK_DURATIONS_SQL = f"""
SELECT id, CASE WHEN end_time IS NULL THEN NULL ELSE
  lpad(CAST((({_SECONDS} % 86400 + 86400) % 86400) // 3600 AS VARCHAR), 2, '0') || ':' ||
  lpad(CAST(((({_SECONDS} % 86400 + 86400) % 86400) % 3600) // 60 AS VARCHAR), 2, '0') || ':' ||
  lpad(CAST((({_SECONDS} % 86400 + 86400) % 86400) % 60 AS VARCHAR), 2, '0') END AS duration
FROM task_runs"""
TASK_DAYS_AGO_SQL = """
SELECT id, strftime(CAST(timezone('UTC', begin_time) AS DATE) - 1, '%Y%m%d') || '000000' AS day_ago FROM task_runs"""
TASK_DATE_STAMPS_SQL = """
SELECT id, strftime(timezone('UTC', begin_time), '%Y%m%d%H%M%S') AS stamp_14,
       strftime(timezone('UTC', begin_time), '%Y%m%d') AS stamp_8,
       CAST(floor(epoch_us(begin_time) / 1000.0) AS BIGINT) AS epoch_ms FROM task_runs"""
TASK_DAILY_REPORT_SQL = f"""
SELECT CAST(timezone('UTC', begin_time) AS DATE) AS day, task_name, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS failed,
       MAX(CASE WHEN end_time IS NOT NULL AND end_time >= begin_time THEN {_SECONDS} END) AS max_seconds
FROM task_runs GROUP BY 1, 2"""
TASK_RETRIED_RUNS_SQL = """
SELECT r.id, r.task_name, f.repeats_id FROM task_runs r JOIN (
  SELECT task_name, begin_time, end_time, status, interface_time, MIN(id) AS repeats_id FROM task_runs GROUP BY ALL) f
ON r.task_name IS NOT DISTINCT FROM f.task_name AND r.begin_time IS NOT DISTINCT FROM f.begin_time
   AND r.end_time IS NOT DISTINCT FROM f.end_time AND r.status IS NOT DISTINCT FROM f.status
   AND r.interface_time IS NOT DISTINCT FROM f.interface_time
WHERE r.id > f.repeats_id"""
TASK_SCALAR_FUNCTION_SQL = "SELECT id, id + 1 AS next_id FROM task_runs"
TASK_STATUS_ENUM_SQL = """
SELECT id, status, CAST(CASE status WHEN 'SUCCESS' THEN 1 WHEN 'FAILED' THEN 2 WHEN 'RUNNING' THEN 3 END AS TINYINT)
  AS status_code FROM task_runs WHERE status IN ('SUCCESS', 'FAILED', 'RUNNING')"""
TASK_RUNS_CSV_ROUNDTRIP_SQL = "SELECT * FROM task_runs"
TASK_RUNS_SAVE_MODES_SQL = "SELECT * FROM task_runs WHERE id % 3 IN (1, 2)"
CATALOG_TABLE_LOAD_SQL = "SELECT * FROM task_runs"
CATALOG_TEXT_TABLE_SQL = """
SELECT split_part(line, ',', 1) AS id, CASE WHEN contains(line, ',') THEN split_part(line, ',', 2) END AS name
FROM (SELECT CAST(id AS VARCHAR) || chr(9) || task_name AS line FROM task_runs)"""
TASK_RUNS_READ_SQL = "SELECT * FROM task_runs"
TASK_RUNS_PUSHDOWN_SQL = "SELECT * FROM task_runs WHERE id > 1"
TASK_RUNS_QUERY_SQL = "SELECT task_name, status, COUNT(*) AS runs FROM task_runs GROUP BY task_name, status"
TASK_RUNS_APPEND_SQL = "SELECT task_name, begin_time, end_time, status, interface_time FROM task_runs"

TASK_BACKFILL_DAYS_SQL = """
WITH r AS (SELECT lower(trim(task_name, ' ')) AS task_name, CAST(timezone('UTC', interface_time) AS DATE) AS day,
                  lower(trim(status, ' ')) = 'success' AS good FROM task_runs WHERE interface_time IS NOT NULL),
t AS (SELECT task_name, day, COUNT(*) AS attempts, coalesce(bool_or(good), false) AS done FROM r GROUP BY ALL),
p AS (SELECT task_name, CAST(unnest(generate_series(MIN(day), (SELECT MAX(day) FROM r), INTERVAL 1 DAY)) AS DATE) AS day FROM r GROUP BY task_name)
SELECT task_name, day, coalesce(attempts, 0) AS attempts FROM p LEFT JOIN t USING (task_name, day) WHERE done IS NOT TRUE"""

TASK_LOAD_PEAKS_SQL = """
WITH r AS (SELECT DISTINCT task_name, epoch_us(begin_time) AS b, epoch_us(end_time) AS e FROM task_runs WHERE end_time > begin_time),
d AS (SELECT DISTINCT b // 86400000000 * 86400000000 AS d FROM r),
m AS (SELECT d, d AS t FROM d UNION SELECT d, b FROM d JOIN r ON b >= d AND b < d + 86400000000
      UNION SELECT d, e FROM d JOIN r ON e >= d AND e < d + 86400000000),
l AS (SELECT d, t, coalesce(lead(t) OVER (PARTITION BY d ORDER BY t), d + 86400000000) - t AS span,
             (SELECT COUNT(*) FROM r WHERE b <= t AND t < e) AS level FROM m),
p AS (SELECT *, MAX(level) OVER (PARTITION BY d) AS peak FROM l)
SELECT CAST(make_timestamp(d) AS DATE) AS day, (SELECT COUNT(*) FROM r WHERE b < d + 86400000000 AND e > d) AS runs,
       MAX(peak) AS peak, make_timestamp(MIN(t)) AS peak_start, CAST(SUM(span) // 1000 AS BIGINT) AS peak_ms
FROM p WHERE level = peak GROUP BY d"""
