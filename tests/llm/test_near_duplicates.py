"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from tessera.llm import textbatch
from tessera.llm.near_duplicates import band_keys, near_duplicates, super_minhash


def brute(rows, words, percent):
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def made_up_texts(seed):
    """Random texts with exact copies, edited copies, chains of edits, odd and empty texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    texts = [None, "", " \t\n", "one", "One", "one two", "x y z", "word " * 3000]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 12, 60, 200]))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 14)):
            copy = list(base)
            for _ in range(int(len(base) * rng.choice([0, 0.01, 0.05, 0.1]))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
            base = copy if rng.random() < 0.3 else base
    rng.shuffle(texts)
    return list(enumerate(texts, start=5))


@pytest.mark.parametrize("words,seed", [(2, 1), (5, 2)])
def test_groups_equal_brute_force(spark, words, seed):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, words=words).collect()}
    assert got == brute(rows, words, 80)


def test_empty_table_repeated_rows_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (9, "a b c d e f")]
    got = sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == sorted([(None, 2, None, True), (3, 2, 3, True), (3, 2, 3, True), (9, 2, 3, False)], key=str)


def test_a_million_small_pairs_share_a_band():
    rng = np.random.default_rng(8)
    for _ in range(20):
        large = rng.integers(0, 1 << 63, (50_000, 5), dtype=np.uint64)
        keys = [band_keys(super_minhash(sets.ravel(), np.arange(len(sets) + 1) * sets.shape[1]), 3) for sets in (large, large[:, :4])]
        assert (keys[0] == keys[1]).any(axis=1).all()


def test_hashes_do_not_depend_on_the_part_size(monkeypatch):
    data = np.random.default_rng(9).integers(0, 256, 5000).astype(np.uint8)
    texts = textbatch.Texts(data, np.array([0, 1200, 1200, 5000]))
    runs = texts.runs(data > 20)
    whole, counts = texts.hashes(data, *runs), texts.tally(np.arange(256) % 3, 3)
    monkeypatch.setattr(textbatch, "SLICE_BYTES", 64)
    textbatch._powers.cache_clear()
    assert (texts.hashes(data, *runs) == whole).all() and (texts.tally(np.arange(256) % 3, 3) == counts).all()
    textbatch._powers.cache_clear()
