"""Keyed tables: upserts, deletes, snapshots, incremental and range reads on plain Parquet.

A keyed table has a record key, optional partition fields and an ordering field. Change
batches are applied as commits with increasing numbers:

* within one batch, per identity the row with the greatest ordering value wins; remaining ties
  go to the greatest tie-break values, NULL lowest;
* across batches the later commit wins, whatever its ordering value;
* a winning delete removes the identity, a later upsert inserts it again.

Identity is ``record_key + partition_fields`` under *partition* scope (a key sent with a new
partition leaves its old row in place) and the record key alone under *global* scope (the row
moves).

Resolution is one aggregation: per identity, ``max(struct(commit, ordering, tie-breaks, ...))``.
Spark computes it with a partial aggregate before the shuffle, so a key repeated in many rows is
reduced inside each map task and never concentrates in one reducer. Commit bounds are applied
*before* resolution and payload filters *after*; otherwise a range read would resurrect old rows.

Two storage layouts are offered:

* copy-on-write (:func:`cow_apply`): a commit rewrites only the partitions it touches, into its
  own folder ``v=<commit>`` partitioned by the partition fields, and its commit-log entry carries a
  manifest naming the folder that holds each live partition; readers only ever see committed snapshots, and older
  snapshots stay readable because nothing is overwritten or deleted;
* merge-on-read (:func:`mor_append`): every commit appends its change rows under
  ``changes/commit=<n>``; readers resolve the latest row per identity, and :func:`mor_compact`
  folds change rows into a base snapshot without changing what is read.

A small commit log (``_log``) records finished commits; a snapshot without a log row is not
visible, so a failed write leaves the previous state readable and re-applying a committed batch
changes nothing.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.session import path_exists
from tessera.sources.catalog import LONG_VALUES, escape_partition_value, fit_folder_names, whole_values

_WIN = "__winner"


@dataclass(frozen=True)
class KeySpec:
    """How rows of a keyed table are identified and ordered."""

    record_key: tuple[str, ...] = ("id",)
    partition_fields: tuple[str, ...] = ()
    ordering: str = "ts"
    tie_break: tuple[str, ...] = ()
    op_column: str = "op"
    delete_op: str = "delete"
    scope: str = "partition"
    commit_column: str = "commit"
    batch_column: str = "batch_id"

    @property
    def identity(self) -> tuple[str, ...]:
        if self.scope == "global":
            return self.record_key
        return self.record_key + self.partition_fields

    @property
    def required(self) -> tuple[str, ...]:
        """Columns that may never be NULL: the record key and the partition values."""
        return self.record_key + self.partition_fields

    def as_global(self) -> "KeySpec":
        return KeySpec(self.record_key, self.partition_fields, self.ordering, self.tie_break,
                       self.op_column, self.delete_op, "global", self.commit_column, self.batch_column)


def split_incomplete(batch: DataFrame, spec: KeySpec) -> tuple[DataFrame, DataFrame]:
    """Split rows into (complete, rejected): rejected rows have a NULL key or partition value."""
    complete = F.lit(True)
    for name in spec.required:
        complete = complete & F.col(name).isNotNull()
    return batch.where(complete), batch.where(~complete)


def partition_path(spec: KeySpec) -> Column:
    """``country/city``-style path; NULL when any part is NULL (never a shortened path)."""
    parts: list[Column] = []
    for i, name in enumerate(spec.partition_fields):
        if i:
            parts.append(F.lit("/"))
        parts.append(F.col(name))
    return F.concat(*parts)


def stamp(batch: DataFrame, spec: KeySpec, commit: Column, key_copy: str | None = "uuid") -> DataFrame:
    """Add the record-key copy, the partition path and the commit stamp to every row."""
    out = batch
    if key_copy:
        out = out.withColumn(key_copy, F.col(spec.record_key[0]))
    return out.withColumn("partition_path", partition_path(spec)).withColumn(spec.commit_column, commit)


def _winner(df: DataFrame, group_cols, order_cols) -> DataFrame:
    """Per group, the row that is greatest in ``order_cols`` then in all remaining columns."""
    rest = [c for c in df.columns if c not in group_cols and c not in order_cols]
    ordered = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in rest])
    return (
        df.groupBy(*group_cols)
        .agg(F.max(ordered).alias(_WIN))
        .select(*group_cols, *[F.col(f"{_WIN}.{c}").alias(c) for c in (*order_cols, *rest)])
        .select(*df.columns)
    )


def precombine(batches: DataFrame, spec: KeySpec) -> DataFrame:
    """One row per (batch, identity): the greatest ordering value, then greatest tie-breaks.

    Deletes compete like upserts. All columns come back unchanged.
    """
    return _winner(batches, (spec.batch_column, *spec.identity), (spec.ordering, *spec.tie_break))


def resolve(changes: DataFrame, spec: KeySpec, upto: int | None = None, after: int | None = None,
            keep_deletes: bool = False) -> DataFrame:
    """Current rows from change rows stamped with ``spec.commit_column``.

    ``upto`` ignores commits after it (a point-in-time read); ``after`` keeps only identities whose
    winning row came from a commit after it (an incremental or range read). Deleted identities
    are dropped unless ``keep_deletes``.
    """
    commit = F.col(spec.commit_column)
    if upto is not None:
        changes = changes.where(commit <= F.lit(upto))
    latest = _winner(changes, spec.identity, (spec.commit_column, spec.ordering, *spec.tie_break))
    if not keep_deletes:
        latest = latest.where(F.col(spec.op_column) != F.lit(spec.delete_op))
    if after is not None:
        latest = latest.where(commit > F.lit(after))
    return latest


def with_commit(batches: DataFrame, spec: KeySpec) -> DataFrame:
    """Batch rows stamped with their commit (the batch number).

    :func:`resolve` picks the same winners from these as from :func:`change_rows`, in one shuffle.
    """
    return batches.withColumn(spec.commit_column, F.col(spec.batch_column))


def balanced(rows: DataFrame, spec: KeySpec) -> DataFrame:
    """Bring the rows of a partition folder together before a write; Spark splits large ones."""
    return rows.hint("rebalance", *[F.col(c) for c in spec.partition_fields]) if spec.partition_fields else rows


def change_rows(batches: DataFrame, spec: KeySpec) -> DataFrame:
    """Precombined batch rows stamped with their commit (the batch number)."""
    return with_commit(precombine(batches, spec), spec)


# --------------------------------------------------------------------------------------------
# Storage: commit log, copy-on-write snapshots, merge-on-read change rows.

_LOG = "_log"

#: Commit of a table that was created without any change rows; every batch is newer.
EMPTY_COMMIT = -1

#: Spark's folder name for a partition value that is NULL or empty text. NULL ones are quarantined.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def with_empty_text(rows: DataFrame, names) -> DataFrame:
    """Text partition columns as they were written: a value that reads as NULL was empty text."""
    return rows.withColumns({n: F.coalesce(n, F.lit("")) for n in names if rows.schema[n].dataType == StringType()})


def commit_log(spark: SparkSession, path: str) -> DataFrame | None:
    """Finished commits of the table at ``path``: (commit, kind, location), or None if new."""
    if not path_exists(spark, f"{path}/{_LOG}"):
        return None
    return spark.read.parquet(f"{path}/{_LOG}")


def latest_commit(spark: SparkSession, path: str, kind: str | None = None) -> int | None:
    """The newest finished commit (optionally of one kind); a one-row aggregate."""
    log = commit_log(spark, path)
    if log is None:
        return None
    if kind is not None:
        log = log.where(F.col("kind") == kind)
    value = log.agg(F.max("commit")).first()[0]
    return None if value is None else int(value)


def record_commit(spark: SparkSession, path: str, commit: int, kind: str, location: str,
                  schema: StructType | None = None, manifest=None, version: int | None = None) -> None:
    """Write the log row of a finished commit.

    ``version`` numbers the writes of a table; a table that is loaded anew keeps counting, so the
    greatest one is the newest whatever its commit. By default it is the commit.

    The schema keeps partition columns typed on read; ``manifest`` (a copy-on-write snapshot's
    live partitions, one entry per partition) travels in the same row, so a commit is one write.
    """
    version = int(commit if version is None else version)
    text = {"kind": kind, "location": location, "schema": schema.json() if schema else None,
            "manifest": json.dumps([list(e) for e in manifest]) if manifest is not None else None}
    row = spark.range(0, 1, 1, 1).select(
        F.lit(int(commit)).cast("long").alias("commit"), *[F.lit(v).cast("string").alias(c) for c, v in text.items()],
        F.lit(version).cast("long").alias("version"))
    name = f"{kind}-{version}"
    row.write.mode("append").parquet(f"{path}/{_LOG}/entry={name}")


def snapshot_location(path: str, version: int) -> str:
    """Folder of one write of a copy-on-write table."""
    return f"{path}/v={int(version)}"


def _stored_schema(table: DataFrame, spec: KeySpec) -> StructType:
    """Schema as a partitioned reader returns it: data columns first, partition columns last."""
    data = [f for f in table.schema.fields if f.name not in spec.partition_fields]
    parts = [table.schema[name] for name in spec.partition_fields]
    return StructType(data + parts)


def _partition_dir(spec: KeySpec, values) -> str:
    # Spark stores empty text under its default folder name and reads it back as NULL.
    return "/".join(f"{name}={escape_partition_value(str(value)) if value != '' else DEFAULT_PARTITION}"
                    for name, value in zip(spec.partition_fields, values))


def _snapshot_entry(spark: SparkSession, path: str):
    """(commit, schema, manifest rows) of the newest snapshot, or None."""
    log = commit_log(spark, path)
    if log is None:
        return None
    stored = log.where(F.col("kind") == "snapshot").orderBy(F.col("version").desc()).first()
    if stored is None:
        return None
    schema = StructType.fromJson(json.loads(stored["schema"]))
    # One entry per live partition: bounded by the number of partitions, not by the rows.
    manifest = [tuple(e) for e in json.loads(stored["manifest"])]
    return int(stored["commit"]), schema, manifest


def _read_partitions(spark: SparkSession, path: str, spec: KeySpec, schema: StructType, entries) -> DataFrame:
    """Rows of the listed partitions, each read from the snapshot folder that last wrote it."""
    if not entries:
        return spark.createDataFrame([], schema)
    paths = []
    for entry in entries:
        *values, version = entry
        suffix = _partition_dir(spec, values)
        paths.append(f"{snapshot_location(path, version)}/{suffix}" if suffix else snapshot_location(path, version))
    fields = [f for f in schema.fields if f.name not in spec.partition_fields]
    with_version = StructType(fields + [LONG_VALUES, StructField("v", LongType())] + [schema[p] for p in spec.partition_fields])
    rows = spark.read.schema(with_version).option("basePath", path).parquet(*paths)
    return whole_values(rows, spec.partition_fields).select(*schema.fieldNames())


def cow_read(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest committed copy-on-write snapshot.

    A snapshot is a manifest of live partitions, each in the folder of the commit that last
    rewrote it; partition columns are recovered from the folder names.
    """
    entry = _snapshot_entry(spark, path)
    if entry is None:
        raise FileNotFoundError(f"no committed snapshot at {path}")
    _, schema, manifest = entry
    return _read_partitions(spark, path, spec_for_partitions(schema, manifest), schema, manifest)


def snapshot_partitions(spark: SparkSession, path: str):
    """(schema, [(partition values, folder)]) of the newest snapshot, for registering it by name."""
    entry = _snapshot_entry(spark, path)
    if entry is None:
        raise FileNotFoundError(f"no committed snapshot at {path}")
    _, schema, manifest = entry
    spec = spec_for_partitions(schema, manifest)
    folders = [(tuple(e[:-1]), f"{snapshot_location(path, e[-1])}/{_partition_dir(spec, e[:-1])}") for e in manifest]
    return schema, folders


def spec_for_partitions(schema: StructType, manifest) -> KeySpec:
    """A spec naming the partition columns of a stored snapshot (the last fields of its schema)."""
    width = len(manifest[0]) - 1 if manifest else 0
    names = tuple(schema.fieldNames()[len(schema.fields) - width:]) if width else ()
    return KeySpec(partition_fields=names)


def _commit_partitions(spark: SparkSession, path: str, spec: KeySpec, commit: int, rows: DataFrame,
                       previous, touched) -> None:
    """Write ``rows`` (the new content of the ``touched`` partitions) as commit ``commit``.

    Partitions are named as their folders are (see ``fit_folder_names``). The new manifest keeps every untouched partition of ``previous`` where it was and points the
    touched ones that still hold rows at the new folder; touched partitions left empty drop out.
    """
    log = commit_log(spark, path)
    version = 1 + (log.where(F.col("kind") == "snapshot").agg(F.max("version")).first()[0] or 0) if log is not None else 1
    while path_exists(spark, snapshot_location(path, version)):  # left by a write that failed
        version += 1
    location = snapshot_location(path, version)
    if spec.partition_fields:
        balanced(fit_folder_names(rows, spec.partition_fields), spec).write.partitionBy(*spec.partition_fields).parquet(location)
        written = spark.read.schema(_stored_schema(rows, spec)).option("basePath", location).parquet(location)
        # One row per partition folder just written (partition values come from the folder names).
        written = with_empty_text(written, spec.partition_fields)
        live = [tuple(r) for r in written.select(*spec.partition_fields).distinct().collect()]
    else:
        rows.write.parquet(location)
        live = [()]
    touched_set = {tuple(t) for t in touched}
    kept = [e for e in (previous or []) if tuple(e[:-1]) not in touched_set]
    manifest = kept + [(*values, version) for values in live]
    record_commit(spark, path, commit, "snapshot", location, _stored_schema(rows, spec), manifest, version)


def _touched_partitions(spark: SparkSession, path: str, spec: KeySpec, changed: DataFrame, manifest, schema,
                        own: bool = True):
    """Partitions a set of changed identities can affect: their own (``own``), and under global
    scope also the partitions where those keys live now (a moved key leaves its old partition)."""
    if not spec.partition_fields:
        return [()]
    parts = changed.select(*spec.partition_fields) if own else None
    if spec.scope == "global":
        current = _read_partitions(spark, path, spec, schema, manifest)
        keys = changed.select(*spec.record_key).distinct()
        living = current.join(keys, list(spec.record_key), "left_semi").select(*spec.partition_fields)
        parts = living if parts is None else parts.unionByName(living)
    # Bounded by the number of partitions of the table.
    return [tuple(r) for r in fit_folder_names(parts, spec.partition_fields).select(*spec.partition_fields).distinct().collect()]


def cow_apply(spark: SparkSession, path: str, batches: DataFrame, spec: KeySpec,
              columns: list[str], overwrite: bool = False, quarantine: str | None = None,
              commit: int | None = None) -> int | None:
    """Apply change batches (``spec.batch_column`` = commit number) to a copy-on-write table.

    Batches whose commit is not newer than the table's last commit are skipped, so re-applying a
    committed batch leaves the table unchanged. All new batches are merged in one pass: their
    change rows are resolved to the latest row per identity and merged (:func:`merge_changes`)
    into the partitions they touch, which alone are rewritten; untouched partitions stay where
    they are and the new snapshot's manifest points at them. The snapshot becomes visible only
    once its log row exists, so a failed write leaves the previous one readable. Rows with a NULL
    key or partition value go to ``quarantine``.

    ``columns`` lists the payload columns stored besides identity, ordering and commit. When the
    caller knows the batches hold exactly one commit, passing it as ``commit`` saves a pass.
    Returns the new commit number (or the current one when nothing was new). Without any batch, a new
    table is created empty, as commit ``EMPTY_COMMIT``.
    """
    entry = None if overwrite else _snapshot_entry(spark, path)
    current_commit = entry[0] if entry else None
    complete, rejected = split_incomplete(batches, spec)
    if current_commit is not None:
        rejected = rejected.where(F.col(spec.batch_column) > F.lit(current_commit))
    if quarantine is not None:
        rejected.write.mode("append").parquet(quarantine)
    if current_commit is not None:
        complete = complete.where(F.col(spec.batch_column) > F.lit(current_commit))
    if commit is not None:
        if current_commit is not None and commit <= current_commit:
            return current_commit
        new_commit = commit
    else:
        # The newest commit comes from one pruned column of the batches, before any shuffle.
        new_commit = complete.agg(F.max(spec.batch_column)).first()[0]
        if new_commit is None and current_commit is not None:
            return current_commit
        if new_commit is None:  # a new table without rows
            new_commit = EMPTY_COMMIT
    stored = [*spec.record_key, *spec.partition_fields, *columns, spec.ordering, spec.commit_column]
    stored = list(dict.fromkeys(stored))
    change_cols = list(dict.fromkeys([*stored, spec.op_column, *spec.tie_break]))
    changes = with_commit(complete, spec).select(*change_cols)
    if entry is None:
        table = resolve(changes, spec).select(*stored)
        _commit_partitions(spark, path, spec, new_commit, table, [], [])
        return int(new_commit)
    _, schema, manifest = entry
    touched = _touched_partitions(spark, path, spec, changes, manifest, schema)
    present = [e for e in manifest if tuple(e[:-1]) in set(touched)]
    base = _read_partitions(spark, path, spec, schema, present).select(*stored)
    merged = merge_changes(base, changes, spec)
    _commit_partitions(spark, path, spec, new_commit, merged, manifest, touched)
    return int(new_commit)


def merge_changes(base: DataFrame, changes: DataFrame, spec: KeySpec) -> DataFrame:
    """Current rows after applying change rows (all newer than ``base``) to ``base``.

    Only the change rows are resolved (shuffled by identity); the base is filtered with an anti
    join on the changed identities, which adaptive execution turns into a broadcast join when
    the changes are small, so a large base is scanned once and never shuffled.
    """
    latest = resolve(changes, spec, keep_deletes=True)
    kept = base.join(latest.select(*spec.identity), list(spec.identity), "left_anti")
    upserts = latest.where(F.col(spec.op_column) != F.lit(spec.delete_op)).select(*base.columns)
    return kept.unionByName(upserts)


def cow_delete(spark: SparkSession, path: str, keys: DataFrame, spec: KeySpec, commit: int) -> int:
    """Delete the identities in ``keys`` as a new commit; absent keys are ignored.

    ``keys`` must hold the identity columns (key and partition under partition scope). Only the
    partitions holding deleted keys are rewritten.
    """
    missing = [c for c in spec.identity if c not in keys.columns]
    if missing:
        raise ValueError(f"key rows lack identity columns {missing}")
    entry = _snapshot_entry(spark, path)
    if entry is None:
        raise FileNotFoundError(f"no committed snapshot at {path}")
    current, schema, manifest = entry
    if commit <= current:
        return current
    doomed = keys.select(*spec.identity).distinct()
    touched = _touched_partitions(spark, path, spec, doomed, manifest, schema, own=spec.scope != "global")
    present = [e for e in manifest if tuple(e[:-1]) in set(touched)]
    base = _read_partitions(spark, path, spec, schema, present)
    kept = base.join(doomed, list(spec.identity), "left_anti").select(*schema.fieldNames())
    _commit_partitions(spark, path, spec, commit, kept, manifest, touched)
    return commit


def mor_append(spark: SparkSession, path: str, batches: DataFrame, spec: KeySpec,
               quarantine: str | None = None) -> None:
    """Append each batch's precombined change rows under ``changes/commit=<n>``.

    Dynamic partition overwrite replaces only the commits being written, so a retried batch
    replaces its own rows instead of duplicating them.
    """
    complete, rejected = split_incomplete(batches, spec)
    stored = latest_commit(spark, path, "changes")
    if stored is not None:
        rejected = rejected.where(F.col(spec.batch_column) > F.lit(stored))
    if quarantine is not None:
        rejected.write.mode("append").parquet(quarantine)
    changes = change_rows(complete, spec).drop(spec.batch_column)
    (changes.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(spec.commit_column)
        .parquet(f"{path}/changes"))
    top = complete.agg(F.max(spec.batch_column)).first()[0]
    if top is not None or stored is None:
        record_commit(spark, path, EMPTY_COMMIT if top is None else int(top), "changes", f"{path}/changes", changes.schema)


def _change_log(spark: SparkSession, path: str) -> DataFrame:
    """All change rows of a merge-on-read table, with the schema that they were written with."""
    newest = commit_log(spark, path).where("kind = 'changes'").orderBy(F.col("version").desc()).first()
    return spark.read.schema(StructType.fromJson(json.loads(newest["schema"]))).parquet(f"{path}/changes")


def mor_read(spark: SparkSession, path: str, spec: KeySpec, upto: int | None = None,
             after: int | None = None) -> DataFrame:
    """Resolve the current rows: compacted base (if any) plus the change rows after it.

    The change rows after the base are resolved and merged into the base with an anti join, so
    the base is not shuffled on read.
    """
    base_commit = latest_commit(spark, path, "base")
    changes = _change_log(spark, path)
    if upto is not None:
        changes = changes.where(F.col(spec.commit_column) <= F.lit(upto))
        if base_commit is not None and upto < base_commit:
            base_commit = None
    if base_commit is None:
        return resolve(changes, spec, after=after)
    base = spark.read.parquet(f"{path}/base/v={base_commit}")
    newer = changes.where(F.col(spec.commit_column) > F.lit(base_commit)).select(*base.columns)
    live = base.where(F.col(spec.op_column) != F.lit(spec.delete_op))
    current = merge_changes(live, newer, spec)
    if after is not None:
        current = current.where(F.col(spec.commit_column) > F.lit(after))
    return current


def mor_compact(spark: SparkSession, path: str, spec: KeySpec, upto: int) -> None:
    """Fold change rows up to ``upto`` into a base snapshot; reads return the same rows after.

    A previous base is carried forward by merging only the change rows after it.
    """
    changes = _change_log(spark, path).where(F.col(spec.commit_column) <= F.lit(upto))
    previous = latest_commit(spark, path, "base")
    if previous is not None and previous < upto:
        base = spark.read.parquet(f"{path}/base/v={previous}")
        base = base.where(F.col(spec.op_column) != F.lit(spec.delete_op))
        newer = changes.where(F.col(spec.commit_column) > F.lit(previous)).select(*base.columns)
        folded = merge_changes(base, newer, spec)
    else:
        folded = resolve(changes, spec)
    location = f"{path}/base/v={int(upto)}"
    folded.write.mode("overwrite").parquet(location)
    record_commit(spark, path, int(upto), "base", location)
