"""Quality rules against plain counting, and the classifier on documents it hasn't seen."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tessera.llm import quality_classifier
from tessera.llm.quality_classifier import classify_quality
from tessera.llm.quality_rules import quality_rules


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered), failed


def test_counts_equal_brute_force(spark):
    rng = random.Random(4)
    pieces = ["a", "b", "éa", "#x", "||", "\n", "\n", " ", "\t", " ", "　", "1", "a b c\n", "the of"]
    texts = [None, "", "\n\n", "a", "word " * 40000] + ["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randint(1, 400))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, rng.choice(["en", None]), 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_words int").repartition(4)
    for r in quality_rules(docs).collect():
        assert tuple(r)[1:7] == brute(texts[r.doc_id]), texts[r.doc_id]
        assert not (r.base_failed and r.kept)
    assert quality_rules(docs.limit(0)).count() == 0


def test_odd_documents_of_a_language_are_dropped(spark):
    rng = random.Random(8)
    text = lambda: " ".join(rng.choice("the of and river house green walked slowly because nobody answered window garden".split()) + rng.choice(["", "", "."]) for _ in range(120))
    rows = [(i, text(), "en") for i in range(60)] + [(100 + i, re.sub(" ", "### ", text()).upper(), "en") for i in range(9)]
    kept = {r.doc_id for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
    assert kept == set(range(60))


def test_held_out_accuracy(spark):
    # Documents made up for this test: bad ones hold one of three words or many capitals.
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 7)))
    rows, truth = [], {}
    for i in range(1500):
        words = [word() for _ in range(rng.randint(20, 80))]
        truth[i] = int(rng.random() < 0.7)
        if not truth[i]:
            words = [w.upper() for w in words] if i % 2 else words[:9] + [rng.choice(["zork", "blarg", "quux"])] + words[9:]
        rows.append((i, " ".join(words), f"s{i % 3}" if i % 5 else None, "x", 0.5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, site_prior double").repartition(4)
    labels = spark.createDataFrame([(i, g) for i, g in truth.items() if i % 2 and i < 1000 or i % 4 == 0] + [(7, None)], "doc_id long, good int")
    held_out = [r for r in classify_quality(docs, labels).collect() if not (r.doc_id % 2 and r.doc_id < 1000 or r.doc_id % 4 == 0)]
    assert sum(r.kept == bool(truth[r.doc_id]) for r in held_out) / len(held_out) > 0.95
    nothing = classify_quality(docs, labels.limit(0))
    assert nothing.where("kept").count() == 1500
    assert classify_quality(docs.limit(0), labels).count() == 0


def test_a_document_does_not_count_in_its_own_prior(spark):
    # Documents made up for this test; "bad" marks those of low quality.
    rows = [(i, "plain words about gardens " + ("bad" if i % 2 else "fine"), f"s{i % 9}") for i in range(400)]
    rows += [(1000, "bad", "alone"), (1001, "fine", "by itself")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'en' lang")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)], "doc_id long, good int")
    got = {r.doc_id: r for r in classify_quality(docs, labels).where("doc_id >= 1000").collect()}
    assert got[1000].evidence < 0 < got[1001].evidence
    assert abs(got[1000].site_prior - got[1001].site_prior) < 1e-9


def test_features_are_stored_in_two_bytes_and_read_back():
    rng = np.random.default_rng(3)
    places = [np.sort(rng.choice(1 << quality_classifier.BITS, n, replace=False)) for n in (0, 1, 70_000, 0, 300, 0)]
    owner = np.repeat(np.arange(len(places)), [len(p) for p in places])
    packed = quality_classifier._packed(owner, np.concatenate(places), len(places))
    assert len(packed[4].as_py()) == 2 * 300 + 16
    for start in range(len(places) + 1):
        rows, found = quality_classifier._found(pa.RecordBatch.from_arrays([packed.slice(start)], ["found"]))
        assert rows.tolist() == (owner[owner >= start] - start).tolist()
        assert found.tolist() == np.concatenate([*places[start:], np.zeros(0, int)]).tolist()


def test_documents_without_labels_are_dropped_where_they_lie(spark):
    docs = spark.range(-500, 20_000).selectExpr("id doc_id", "cast('' as binary) found")
    ids = spark.range(-500, 20_000, 100).selectExpr("id doc_id")
    left = {r.doc_id for r in quality_classifier._with_marked_ids(docs, ids).collect()}
    assert left >= set(range(-500, 20_000, 100)) and len(left) < 220
