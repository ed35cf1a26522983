"""Keyed person jobs over a table without rows, a last batch without deletes, and very long partition values."""

import pytest

from tessera.plans import person
from tessera.testing import duckdb_rows

JOBS = [
    (person.person_load, 0), (person.person_upsert, 0), (person.person_upsert_global, 0), (person.person_merge_on_read, 0),
    (person.person_commits, 0), (person.person_delete_where, 0), (person.person_delete_keys, 1), (person.person_duplicate_keys, 0),
    (person.person_catalog_sync, 0), (person.person_partition_glob, 0),
]


@pytest.mark.parametrize("job,rows", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_no_batches(spark, tmp_path, job, rows):
    spark.createDataFrame([], person.BATCH_SCHEMA).write.parquet(str(tmp_path / "person_batches.parquet"))
    assert job(spark, str(tmp_path)).count() == rows


def test_last_batch_without_deletes(spark, tmp_path):
    rows = [(1, 1, "upsert", 1, "A", "b", "x", 1), (12, 1, "upsert", 1, "A", "b", "y", 1)]
    spark.createDataFrame(rows, person.BATCH_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "t"))
    part = next((tmp_path / "t").glob("*.parquet"))
    part.rename(tmp_path / "person_batches.parquet")
    _, want = duckdb_rows(str(tmp_path), person.PERSON_DELETE_KEYS_SQL)
    assert [tuple(r) for r in person.person_delete_keys(spark, str(tmp_path)).collect()] == want == [(1, 0, 0, 1)]


def test_cities_too_long_for_a_folder_name(spark, tmp_path):
    long = ["ü/" * 150, "ü/" * 149 + "u/", "c" * 255]
    rows = [(1, 1, "upsert", i, "A", c, "x", 1) for i, c in enumerate([*long, "b", ""])]
    rows += [(2, 2, "upsert", 0, "A", long[0], "new", 2), (2, 2, "delete", 1, "A", long[1], None, None), (2, 2, "upsert", 2, "A", "b", "moved", 3)]
    spark.createDataFrame(rows, person.BATCH_SCHEMA).write.parquet(str(tmp_path / "person_batches.parquet"))
    got = {(r.id, r.city, r.name) for r in person.person_upsert(spark, str(tmp_path)).collect()}
    assert got == {(0, long[0], "new"), (2, long[2], "x"), (2, "b", "moved"), (3, "b", "x"), (4, "", "x")}
    moved = {(r.id, r.city) for r in person.person_upsert_global(spark, str(tmp_path)).collect()}
    assert moved == {(0, long[0]), (2, "b"), (3, "b"), (4, "")}
    assert {r.city for r in person.person_partition_glob(spark, str(tmp_path), country="A").collect()} == {c for _, c, _ in got}


def test_long_city_in_the_catalog(spark, tmp_path):
    rows = [(b, 1, "upsert", i, "A", c, "x", 1) for b, i, c in [(1, 1, "ü" * 200), (1, 2, "ü" * 200), (1, 3, "b"), (2, 4, "ü" * 199)]]
    spark.createDataFrame(rows, person.BATCH_SCHEMA).write.parquet(str(tmp_path / "person_batches.parquet"))
    got = {tuple(r) for r in person.person_catalog_sync(spark, str(tmp_path), database="long_names").select("city", "rows").collect()}
    assert got == {("ü" * 200, 2), ("ü" * 199, 1), ("b", 1)}
