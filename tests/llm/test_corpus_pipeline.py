"""Filtering stages of the corpus pipeline on documents that the test makes up."""

import os
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept boolean"


def made_up_documents():
    """Clean texts, and one document for each reason to drop or change it."""
    rng = random.Random(3)
    words = "the of and river house green walked slowly because nobody answered window garden summer letters under old bridge".split()
    text = lambda: " ".join(rng.choice(words) + rng.choice(["", "", "", "."]) for _ in range(150))
    rows = {i: text() for i in range(40)}
    item = "A train leaves the town at 7 and runs 90 km to the sea where it waits for 2 hours before the boat leaves again"
    rows |= {50: rows[3] + " again", 51: text() + " " + item, 52: "too short", 53: "buy now " * 200, 54: None, 55: ""}
    rows[56] = text() + " write to anna@example.com"
    return rows, item


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    rows, item = made_up_documents()
    folder = str(tmp_path)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    docs = spark.createDataFrame([(i, t, "en", None, len(t or ""), None) for i, t in rows.items()], SCHEMA).repartition(3)
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        left.append({r.doc_id: r for r in docs.collect()})
    clean = set(range(40)) | {56}
    assert [set(x) for x in left] == [clean | {50, 51}, clean | {51}, clean, clean]
    assert left[-1][56].text.endswith("write to <email>") and left[-1][56].n_chars == len(left[-1][56].text)
    assert all(left[-1][i].text == rows[i] for i in range(40))


def test_rows_without_an_id_or_with_a_shared_one_are_judged_alone(spark, tmp_path):
    rows, item = made_up_documents()
    folder = str(tmp_path)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    good = [(None, rows[0]), (None, rows[1]), (7, rows[2]), (7, rows[3]), (8, rows[4]), (9, rows[5])]
    bad = [(None, "too short"), (8, "too short"), (None, rows[51]), (9, rows[51] + " again"), (7, rows[3])]
    docs = spark.createDataFrame([(i, t, "en", None, len(t), None) for i, t in good + bad], SCHEMA).repartition(3)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted((i or 0, t) for i, t in good)


def test_stages_take_an_empty_table(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
