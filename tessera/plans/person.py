"""Keyed person table jobs over ``person_batches`` (change batches applied in ``batch_id`` order).

Record key ``id``, partition fields ``country`` and ``city`` (stored as ``country/city``
folders), ordering field ``ts``; ties within a batch go to the greatest ``op``, then ``name``,
then ``age``. Batch ``b`` is commit ``b``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.operators import keyed
from tessera.session import read_table, work_dir
from tessera.sources import catalog, files

PERSON = keyed.KeySpec(
    record_key=("id",),
    partition_fields=("country", "city"),
    ordering="ts",
    tie_break=("op", "name", "age"),
)
PERSON_GLOBAL = PERSON.as_global()
PAYLOAD = ["name", "age"]

BATCH_SCHEMA = StructType([
    StructField("batch_id", LongType()),
    StructField("ts", LongType()),
    StructField("op", StringType()),
    StructField("id", LongType()),
    StructField("country", StringType()),
    StructField("city", StringType()),
    StructField("name", StringType()),
    StructField("age", LongType()),
])

TABLE_COLUMNS = ["id", "country", "city", "name", "age", "ts", "partition_path", "commit"]


def batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "person_batches")


def _present(rows: DataFrame) -> DataFrame:
    """Table rows in the published column order, with the ``country/city`` path."""
    return (rows.withColumn("partition_path", keyed.partition_path(PERSON))
            .withColumn("commit", F.col("commit").cast("bigint")).select(*TABLE_COLUMNS))


def build_table(spark: SparkSession, changes: DataFrame, spec: keyed.KeySpec, name: str) -> tuple[str, int]:
    """Apply the batches to a new copy-on-write table; returns (table path, last commit)."""
    path = work_dir(spark, name)
    commit = keyed.cow_apply(spark, path, changes, spec, PAYLOAD, overwrite=True,
                             quarantine=f"{path}/_quarantine")
    return path, commit


def person_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Initial load: batch 1 alone becomes commit 1 of a new partitioned table."""
    first = batches(spark, sf_dir).where(F.col("batch_id") == 1)
    path, _ = build_table(spark, first, PERSON, "person-load")
    return _present(keyed.cow_read(spark, path))


def person_precombine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per (batch, id, country, city): the greatest ts, ties by op, name, age."""
    complete, _ = keyed.split_incomplete(batches(spark, sf_dir), PERSON)
    return keyed.precombine(complete, PERSON).select(
        "batch_id", "id", "country", "city", "op", "name", "age", "ts")


def person_stamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every change row with the key copy ``uuid``, ``partition_path`` and ``commit``."""
    return keyed.stamp(batches(spark, sf_dir), PERSON, F.col("batch_id"))


def person_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy-on-write table after all batches, keys scoped to their partition."""
    path, _ = build_table(spark, batches(spark, sf_dir), PERSON, "person-cow")
    return _present(keyed.cow_read(spark, path))


def person_upsert_global(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Table-wide keys: a key sent with a new country or city moves there."""
    path, _ = build_table(spark, batches(spark, sf_dir), PERSON_GLOBAL, "person-cow-global")
    return _present(keyed.cow_read(spark, path))


MOR_COMPACT_AT = 6


def person_merge_on_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge-on-read: change rows appended per commit, compacted once, resolved on read."""
    path = work_dir(spark, "person-mor")
    keyed.mor_append(spark, path, batches(spark, sf_dir), PERSON, quarantine=f"{path}/_quarantine")
    keyed.mor_compact(spark, path, PERSON, upto=MOR_COMPACT_AT)
    return _present(keyed.mor_read(spark, path, PERSON))


def _changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    complete, _ = keyed.split_incomplete(batches(spark, sf_dir), PERSON)
    return keyed.with_commit(complete, PERSON)


def person_incremental(spark: SparkSession, sf_dir: str, begin: int = 1) -> DataFrame:
    """Current state of every record changed after commit ``begin``."""
    return _present(keyed.resolve(_changes(spark, sf_dir), PERSON, after=begin))


def person_range(spark: SparkSession, sf_dir: str, begin: int = 1, end: int = 3) -> DataFrame:
    """Records changed in commits (begin, end], each as of ``end``."""
    return _present(keyed.resolve(_changes(spark, sf_dir), PERSON, upto=end, after=begin))


def person_as_of(spark: SparkSession, sf_dir: str, end: int = 10) -> DataFrame:
    """The table exactly as it stood after commit ``end``."""
    return _present(keyed.resolve(_changes(spark, sf_dir), PERSON, upto=end))


def person_change_feed(spark: SparkSession, sf_dir: str, begin: int = 1, end: int = 3) -> DataFrame:
    """The change feed between two commits: every winning change (upserts and deletes) of the
    commits in (begin, end], one per identity and commit, for consumers that replay changes."""
    complete, _ = keyed.split_incomplete(batches(spark, sf_dir), PERSON)
    feed = keyed.change_rows(complete, PERSON).where((F.col("commit") > begin) & (F.col("commit") <= end))
    return feed.select("id", "country", "city", "op", "name", "age", "ts", F.col("commit").cast("bigint"))


def person_commits(spark: SparkSession, sf_dir: str, n: int = 10) -> DataFrame:
    """The oldest ``n`` commits that still stamp rows of the current table."""
    path, _ = build_table(spark, batches(spark, sf_dir), PERSON, "person-commits")
    return keyed.cow_read(spark, path).select("commit").distinct().orderBy("commit").limit(n)


DELETE_COMMIT = 13


def person_delete_where(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete the current rows whose id modulo 7 is 5, by key and partition, as commit 13."""
    path, _ = build_table(spark, batches(spark, sf_dir), PERSON, "person-delete-where")
    doomed = keyed.cow_read(spark, path).where(F.pmod(F.col("id"), F.lit(7)) == 5)
    keyed.cow_delete(spark, path, doomed, PERSON, DELETE_COMMIT)
    return _present(keyed.cow_read(spark, path))


def require_key_columns(spark: SparkSession, key_file: str, spec: keyed.KeySpec) -> None:
    """Reject a key file whose records lack the record key or a partition field.

    The file's own fields are inferred (key files are small), because a declared schema would
    silently read missing fields as NULL. A file without records lists no keys and lacks nothing.
    """
    if spark.read.text(key_file).isEmpty():
        return
    present = set(spark.read.json(key_file).columns)
    missing = [c for c in spec.identity if c not in present]
    if missing:
        raise ValueError(f"key file {key_file} lacks the columns {missing}")


def person_delete_keys(spark: SparkSession, sf_dir: str, last_batch: int = 11) -> DataFrame:
    """Delete the records listed in a key file from the table of batches 1..11; count what is left.

    The key file is the delete rows of the next batch, written as JSON lines and read back with
    a declared schema. A file without key and partition columns is rejected.
    """
    all_batches = batches(spark, sf_dir)
    path, commit = build_table(spark, all_batches.where(F.col("batch_id") <= last_batch), PERSON,
                               "person-delete-keys")
    key_rows = all_batches.where((F.col("batch_id") == last_batch + 1) & (F.col("op") == "delete"))
    key_file = f"{path}/_keyfile"
    files.write_json_lines(key_rows.select("id", "country", "city"), key_file)
    require_key_columns(spark, key_file, PERSON)
    keys = files.read_json_lines(spark, key_file, StructType([
        StructField("id", LongType()), StructField("country", StringType()), StructField("city", StringType())]))
    keys, _ = keyed.split_incomplete(keys, PERSON)
    keys = keys.select(*PERSON.identity).distinct()
    before = keyed.cow_read(spark, path)
    # One full outer join on the identity yields all three counts in a single aggregate.
    table_side = before.select(*PERSON.identity, F.lit(1).alias("in_table"))
    file_side = keys.select(*PERSON.identity, F.lit(1).alias("in_file"))
    summary = (table_side.join(file_side, list(PERSON.identity), "full_outer")
               .agg(F.count("in_table").alias("rows_before"),
                    F.count("in_file").alias("keys_in_file"),
                    F.count(F.when(F.col("in_table").isNotNull() & F.col("in_file").isNotNull(), 1))
                    .alias("rows_deleted")))
    summary = summary.select("rows_before", "keys_in_file", "rows_deleted",
                             (F.col("rows_before") - F.col("rows_deleted")).alias("rows_after"))
    counted = spark.createDataFrame([summary.first()], summary.schema)
    keyed.cow_delete(spark, path, keys, PERSON, commit + 1)
    left = keyed.cow_read(spark, path).agg(F.count(F.lit(1)).alias("rows_after")).first()[0]
    if left != counted.first()["rows_after"]:
        raise RuntimeError("delete left an unexpected number of rows")
    return counted


def person_duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Record keys present in more than one row of the partition-scoped table."""
    path, _ = build_table(spark, batches(spark, sf_dir), PERSON, "person-duplicates")
    return (keyed.cow_read(spark, path).groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def person_catalog_sync(spark: SparkSession, sf_dir: str, database: str = "keyed",
                        table: str = "person") -> DataFrame:
    """Publish the table by name after each commit; report rows per partition.

    Readers of the name see one whole commit at any time.
    """
    path = work_dir(spark, "person-catalog")
    complete, rejected = keyed.split_incomplete(batches(spark, sf_dir), PERSON)
    rejected.write.mode("append").parquet(f"{path}/_quarantine")
    # The commit numbers (one row per batch) drive one commit and one registration each.
    commits = [r[0] for r in complete.select("batch_id").distinct().orderBy("batch_id").collect()]
    if not commits:  # publish the empty table, so that the name shows no earlier rows
        commits = [keyed.cow_apply(spark, path, complete, PERSON, PAYLOAD)]
    published = None
    for commit in commits:
        done = keyed.cow_apply(spark, path, complete.where(F.col("batch_id") == commit), PERSON, PAYLOAD,
                               commit=int(commit))
        if done is None:
            continue
        schema, partitions = keyed.snapshot_partitions(spark, path)
        published = catalog.publish_snapshot(spark, database, table, path, schema, PERSON.partition_fields, partitions,
                                             replaces=published)
    registered = spark.table(f"{database}.{table}")
    per_partition = (registered.groupBy(keyed.partition_path(PERSON).alias("partition_path"))
                     .agg(F.count(F.lit(1)).alias("rows")))
    parts = catalog.split_partition_path(F.col("partition_path"), ["country", "city"])
    return per_partition.select("partition_path", *parts, "rows")


def person_partition_glob(spark: SparkSession, sf_dir: str, country: str = "Norland") -> DataFrame:
    """Store the table in country/city folders, then read one country's folders by pattern."""
    path, _ = build_table(spark, batches(spark, sf_dir), PERSON, "person-glob")
    stored = work_dir(spark, "person-folders")
    catalog.fit_folder_names(keyed.cow_read(spark, path), PERSON.partition_fields).write.partitionBy("country", "city").parquet(stored)
    pattern = f"country={catalog.escape_partition_value(country)}/*"
    schema = StructType([
        StructField("id", LongType()), StructField("name", StringType()), StructField("age", LongType()),
        StructField("ts", LongType()), StructField("commit", LongType()), catalog.LONG_VALUES,
        StructField("country", StringType()), StructField("city", StringType())])
    if files.matches(spark, f"{stored}/{pattern}"):
        df = spark.read.schema(schema).option("basePath", stored).parquet(f"{stored}/{pattern}")
    else:  # nobody lives there
        df = spark.createDataFrame([], schema)
    df = catalog.whole_values(df, PERSON.partition_fields)
    return df.select("id", "country", "city", "name", "age", "ts", "commit")


def person_json_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the change rows as JSON lines and read them back with the declared schema."""
    out = work_dir(spark, "person-json")
    files.write_json_lines(batches(spark, sf_dir), out)
    return files.read_json_lines(spark, out, BATCH_SCHEMA)


def person_sql_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the change rows as view ``people`` and project them with SQL."""
    batches(spark, sf_dir).createOrReplaceTempView("people")
    return spark.sql("SELECT country, city, id, name, age FROM people")


def person_changes_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every change next to its record's current state, to find edits that were overwritten or lost."""
    complete, _ = keyed.split_incomplete(batches(spark, sf_dir), PERSON)
    current = keyed.resolve(keyed.with_commit(complete, PERSON), PERSON).select(
        *PERSON.identity, *[F.col(c).alias(f"current_{c}") for c in ("commit", "ts", "name", "age")])
    return complete.join(current, list(PERSON.identity), "left").select(
        "batch_id", "id", "country", "city", "op", "ts", "name", "age", "current_commit", "current_ts", "current_name", "current_age")


def person_key_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of every record key, deletes included, oldest first, and what replaced it."""
    complete, _ = keyed.split_incomplete(batches(spark, sf_dir), PERSON)
    versions = keyed.change_rows(complete, PERSON)
    number = F.row_number().over(Window.partitionBy("id").orderBy("commit", "country", "city"))
    following = F.lead("commit").over(Window.partitionBy(*PERSON.identity).orderBy("commit"))
    return versions.select("id", number.cast("long").alias("version"), "commit", "country", "city", "op", "name", "age", "ts",
                           following.alias("replaced_by")).orderBy("id", "version")


# Reference SQL (DuckDB dialect) over a view named person_batches.
_RESOLVED = """
WITH valid AS (
  SELECT * FROM person_batches WHERE id IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {identity}
      ORDER BY batch_id DESC, ts DESC, op DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) AS rn
  FROM valid {where})
SELECT id, country, city, name, age, ts, country || '/' || city AS partition_path, batch_id AS "commit"
FROM ranked WHERE rn = 1 AND op <> 'delete' {after}
"""

PERSON_UPSERT_SQL = _RESOLVED.format(identity="id, country, city", where="", after="")
PERSON_MERGE_ON_READ_SQL = PERSON_UPSERT_SQL
PERSON_UPSERT_GLOBAL_SQL = _RESOLVED.format(identity="id", where="", after="")
PERSON_LOAD_SQL = _RESOLVED.format(identity="id, country, city", where="WHERE batch_id = 1", after="")
PERSON_INCREMENTAL_SQL = _RESOLVED.format(identity="id, country, city", where="", after='AND batch_id > 1')
PERSON_RANGE_SQL = _RESOLVED.format(identity="id, country, city", where="WHERE batch_id <= 3",
                                    after="AND batch_id > 1")
PERSON_AS_OF_SQL = _RESOLVED.format(identity="id, country, city", where="WHERE batch_id <= 10", after="")
PERSON_CHANGE_FEED_SQL = """
SELECT id, country, city, op, name, age, ts, batch_id AS "commit" FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, id, country, city
      ORDER BY ts DESC, op DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) AS rn
  FROM person_batches WHERE id IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL)
WHERE rn = 1 AND batch_id > 1 AND batch_id <= 3
"""
PERSON_COMMITS_SQL = f"""SELECT DISTINCT "commit" FROM ({PERSON_UPSERT_SQL}) ORDER BY 1 LIMIT 10"""
PERSON_DELETE_WHERE_SQL = f"SELECT * FROM ({PERSON_UPSERT_SQL}) WHERE id % 7 <> 5"
PERSON_DUPLICATE_KEYS_SQL = f"""
SELECT id, COUNT(*) AS copies FROM ({PERSON_UPSERT_SQL}) GROUP BY id HAVING COUNT(*) > 1"""
PERSON_CATALOG_SYNC_SQL = f"""
SELECT partition_path, country, city, COUNT(*) AS rows FROM ({PERSON_UPSERT_SQL})
GROUP BY partition_path, country, city"""
PERSON_PARTITION_GLOB_SQL = f"""
SELECT id, country, city, name, age, ts, "commit" FROM ({PERSON_UPSERT_SQL}) WHERE country = 'Norland'"""
_UPTO_11 = _RESOLVED.format(identity="id, country, city", where="WHERE batch_id <= 11", after="")
PERSON_DELETE_KEYS_SQL = f"""
WITH t AS ({_UPTO_11}),
k AS (SELECT DISTINCT id, country, city FROM person_batches
      WHERE batch_id = 12 AND op = 'delete' AND id IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL)
SELECT (SELECT COUNT(*) FROM t) AS rows_before, (SELECT COUNT(*) FROM k) AS keys_in_file,
       (SELECT COUNT(*) FROM t SEMI JOIN k USING (id, country, city)) AS rows_deleted,
       (SELECT COUNT(*) FROM t) - (SELECT COUNT(*) FROM t SEMI JOIN k USING (id, country, city)) AS rows_after
"""
PERSON_PRECOMBINE_SQL = """
SELECT batch_id, id, country, city, op, name, age, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, id, country, city
      ORDER BY ts DESC, op DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) AS rn
  FROM person_batches WHERE id IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL)
WHERE rn = 1
"""
PERSON_STAMP_SQL = """
SELECT *, id AS uuid, country || '/' || city AS partition_path, batch_id AS "commit" FROM person_batches
"""
PERSON_JSON_ROUNDTRIP_SQL = "SELECT * FROM person_batches"
PERSON_SQL_VIEW_SQL = "SELECT country, city, id, name, age FROM person_batches"
PERSON_CHANGES_CURRENT_SQL = f"""
SELECT b.batch_id, b.id, b.country, b.city, b.op, b.ts, b.name, b.age,
       c."commit" AS current_commit, c.ts AS current_ts, c.name AS current_name, c.age AS current_age
FROM person_batches b LEFT JOIN ({PERSON_UPSERT_SQL}) c ON b.id = c.id AND b.country = c.country AND b.city = c.city
WHERE b.id IS NOT NULL AND b.country IS NOT NULL AND b.city IS NOT NULL"""
PERSON_KEY_HISTORY_SQL = """
SELECT id, row_number() OVER (PARTITION BY id ORDER BY batch_id, country, city) AS version, batch_id AS "commit",
       country, city, op, name, age, ts, lead(batch_id) OVER (PARTITION BY id, country, city ORDER BY batch_id) AS replaced_by
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, id, country, city
                                   ORDER BY ts DESC, op DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) AS rn
      FROM person_batches WHERE id IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL) WHERE rn = 1"""
