"""Keyed-table semantics on change batches built here (made-up people)."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import keyed
from tessera.session import work_dir

SPEC = keyed.KeySpec(record_key=("id",), partition_fields=("country", "city"), ordering="ts",
                     tie_break=("op", "name", "age"))
SCHEMA = "batch_id long, ts long, op string, id long, country string, city string, name string, age long"

BATCHES = [
    (1, 10, "upsert", 1, "N", "A", "ann", 30),
    (1, 10, "upsert", 2, "N", "A", "bob", 40),
    (1, 11, "upsert", 2, "N", "A", "bob", 41),        # greater ts wins within the batch
    (1, 10, "upsert", 3, "N", "B", "cid", 50),
    (1, 10, "upsert", None, "N", "B", "nul", 1),      # NULL key: quarantined
    (1, 10, "upsert", 9, "N", None, "nul", 1),        # NULL city: quarantined
    (2, 5, "upsert", 1, "N", "A", "ann", 31),         # later commit wins despite a lower ts
    (2, 20, "upsert", 3, "N", "C", "cid", 51),        # key sent to another city
    (2, 20, "upsert", 2, "N", "A", "bob", 0),         # losing duplicate (same ts, lower name? no: same name, age 0)
    (2, 20, "upsert", 2, "N", "A", "bob", 42),
    (3, 30, "delete", 2, "N", "A", None, None),
    (4, 40, "upsert", 2, "N", "A", "bob", 43),        # re-insert after delete
    (4, 40, "delete", 7, "N", "A", None, None),       # deleting an absent key does nothing
]


def _batches(spark, rows=BATCHES):
    return spark.createDataFrame(rows, SCHEMA)


def _state(df, cols=("id", "country", "city", "name", "age", "commit")):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_partition_scope(spark):
    changes = keyed.change_rows(keyed.split_incomplete(_batches(spark), SPEC)[0], SPEC)
    got = _state(keyed.resolve(changes, SPEC))
    assert got == [(1, "N", "A", "ann", 31, 2), (2, "N", "A", "bob", 43, 4),
                   (3, "N", "B", "cid", 50, 1), (3, "N", "C", "cid", 51, 2)]


def test_global_scope_moves_rows(spark):
    spec = SPEC.as_global()
    changes = keyed.change_rows(keyed.split_incomplete(_batches(spark), spec)[0], spec)
    got = _state(keyed.resolve(changes, spec))
    assert (3, "N", "C", "cid", 51, 2) in got and (3, "N", "B", "cid", 50, 1) not in got


def test_range_and_point_in_time(spark):
    changes = keyed.change_rows(keyed.split_incomplete(_batches(spark), SPEC)[0], SPEC)
    as_of_3 = _state(keyed.resolve(changes, SPEC, upto=3))
    assert [r[0] for r in as_of_3] == [1, 3, 3]
    rng = _state(keyed.resolve(changes, SPEC, upto=3, after=1))
    assert rng == [(1, "N", "A", "ann", 31, 2), (3, "N", "C", "cid", 51, 2)]


def test_copy_on_write_storage_is_idempotent_and_quarantines(spark):
    path = work_dir(spark, "test-cow")
    batches = _batches(spark)
    commit = keyed.cow_apply(spark, path, batches, SPEC, ["name", "age"], quarantine=f"{path}/_q")
    assert commit == 4
    first = _state(keyed.cow_read(spark, path))
    again = keyed.cow_apply(spark, path, batches, SPEC, ["name", "age"])
    assert again == 4 and _state(keyed.cow_read(spark, path)) == first
    assert spark.read.parquet(f"{path}/_q").count() == 2
    # the stored snapshot is partitioned by country and city folders
    assert spark.read.parquet(f"{path}/v=1").inputFiles()[0].count("country=") == 1


def test_incremental_batches_equal_one_pass(spark):
    one = work_dir(spark, "test-cow-one")
    keyed.cow_apply(spark, one, _batches(spark), SPEC, ["name", "age"])
    step = work_dir(spark, "test-cow-step")
    for b in (1, 2, 3, 4):
        keyed.cow_apply(spark, step, _batches(spark).where(F.col("batch_id") == b), SPEC, ["name", "age"])
    assert _state(keyed.cow_read(spark, one)) == _state(keyed.cow_read(spark, step))


def test_merge_on_read_with_compaction(spark):
    path = work_dir(spark, "test-mor")
    keyed.mor_append(spark, path, _batches(spark), SPEC)
    before = _state(keyed.mor_read(spark, path, SPEC))
    keyed.mor_compact(spark, path, SPEC, upto=3)
    assert _state(keyed.mor_read(spark, path, SPEC)) == before
    keyed.mor_append(spark, path, _batches(spark).where(F.col("batch_id") == 4), SPEC)
    assert _state(keyed.mor_read(spark, path, SPEC)) == before


def test_delete_requires_identity_columns(spark):
    path = work_dir(spark, "test-del")
    keyed.cow_apply(spark, path, _batches(spark), SPEC, ["name", "age"])
    try:
        keyed.cow_delete(spark, path, spark.createDataFrame([(1,)], "id long"), SPEC, 5)
    except ValueError:
        pass
    else:
        raise AssertionError("a key file without partition columns must be rejected")


def _eager(rows):
    """Brute force: apply batches in order with dictionaries."""
    table = {}
    for b, group in itertools.groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0]):
        best = {}
        for r in group:
            ident = (r[3], r[4], r[5])
            key = (r[1], r[2], r[6] is not None, r[6] or "", r[7] is not None, r[7] or 0)
            if ident not in best or key > best[ident][0]:
                best[ident] = (key, r)
        for ident, (_, r) in best.items():
            if r[2] == "delete":
                table.pop(ident, None)
            else:
                table[ident] = (r[6], r[7], b)
    return sorted((i[0], i[1], i[2], v[0], v[1], v[2]) for i, v in table.items())


row = st.tuples(st.integers(1, 4), st.integers(0, 3), st.sampled_from(["upsert", "delete"]),
                st.integers(1, 3), st.just("N"), st.sampled_from(["A", "B"]),
                st.sampled_from(["x", "y", None]), st.sampled_from([1, 2, None]))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, max_size=12))
def test_change_rows_equal_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA) if rows else spark.createDataFrame([], SCHEMA)
    got = _state(keyed.resolve(keyed.change_rows(df, SPEC), SPEC))
    assert got == _eager(rows)


def test_copy_on_write_rewrites_only_touched_partitions(spark):
    path = work_dir(spark, "test-cow-parts")
    keyed.cow_apply(spark, path, _batches(spark).where(F.col("batch_id") == 1), SPEC, ["name", "age"])
    keyed.cow_apply(spark, path, _batches(spark).where(F.col("batch_id") == 3), SPEC, ["name", "age"])
    _, folders = keyed.snapshot_partitions(spark, path)
    where = {values: folder for values, folder in folders}
    # Batch 3 deletes a key of (N, A) only: that partition moves to the folder of the second write, (N, B) stays.
    assert "/v=2/" in where[("N", "A")] and "/v=1/" in where[("N", "B")]
    assert _state(keyed.cow_read(spark, path), ("id", "city", "commit")) == [(1, "A", 1), (3, "B", 1)]


def test_global_delete_finds_the_key_in_any_partition(spark):
    spec = SPEC.as_global()
    path = work_dir(spark, "test-cow-global-del")
    keyed.cow_apply(spark, path, _batches(spark), spec, ["name", "age"])
    keyed.cow_delete(spark, path, spark.createDataFrame([(3,)], "id long"), spec, 9)
    assert sorted(r["id"] for r in keyed.cow_read(spark, path).collect()) == [1, 2]


def test_emptied_partition_disappears(spark):
    path = work_dir(spark, "test-cow-empty")
    rows = [(1, 1, "upsert", 5, "N", "Z", "zed", 1), (2, 2, "delete", 5, "N", "Z", None, None)]
    keyed.cow_apply(spark, path, spark.createDataFrame(rows[:1], SCHEMA), SPEC, ["name", "age"])
    keyed.cow_apply(spark, path, spark.createDataFrame(rows[1:], SCHEMA), SPEC, ["name", "age"])
    assert keyed.cow_read(spark, path).count() == 0
    assert keyed.snapshot_partitions(spark, path)[1] == []


def test_key_file_without_partition_columns_is_rejected(spark):
    import pytest

    from tessera.plans.person import PERSON, require_key_columns
    from tessera.sources import files

    path = work_dir(spark, "test-keyfile")
    files.write_json_lines(spark.createDataFrame([(5,)], "id long"), path)
    with pytest.raises(ValueError):
        require_key_columns(spark, path, PERSON)
