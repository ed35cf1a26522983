"""License phrases and notices against a brute-force search of every block."""

import math
import random
import re

from tessera.llm.licenses import NAMING, NOTICES, PHRASES, find_licenses


def brute(text, percent=80):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, base, labels, close, score = [], set(), set(), set(), 0.0
    for phrase, label in PHRASES.items():
        p = phrase.split()
        for i in range(len(words)):
            if words[i:i + len(p)] == p:
                places.append(i)
                base.add(label)
                score = 1.0
    for notice, label in NOTICES.items():
        tokens, reach = set(notice.split()), math.ceil(len(notice.split()) * 1.5)
        need = math.ceil(percent * len(tokens) / 100)
        holds = lambda block: len(tokens & set(block)) >= need and tokens & NAMING <= set(block)
        for i, w in enumerate(words):
            if w in tokens and holds(words[max(0, i - reach + 1): i + reach]):
                labels.add(label)
            if holds(words[i: i + reach]):
                close.add(label)
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), base | labels, base | close, score


def test_against_brute_force(spark):
    rng = random.Random(11)
    pool = [*PHRASES, *NOTICES, "CC BY-NC 4.0", "All rights reserved.", "all rights", "reserved", "é", "the", "license", "gnu", "cc", "by", "\n", "under", "Lizenz"]
    texts = [None, "", "...", "cc by " * 4000] + [" ".join(rng.choice(pool + ["filler text of some words"] * 10) for _ in range(rng.randint(1, 30))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)] + [(None, "cc by", "x", 7)], "doc_id long, text string, word string, row int").repartition(4)
    got = {r.doc_id: r for r in find_licenses(docs).collect()}
    assert len(got) == len(texts) + 1 and got[None].n_base == 1
    for i, text in enumerate(texts):
        r, want = got[i], brute(text)
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == want[:5]
        # Every short enough block is found, and nothing but blocks around a word of the notice.
        assert want[6] <= set(r.labels.split(",")) - {""} <= want[5]
        assert 0 <= r.score <= 1 and (r.score == 1 or not want[7])


def test_a_changed_notice_is_found(spark):
    text = "Some text. Released under an MIT License. More."
    docs = spark.createDataFrame([(1, text), (2, "released under the sea")], "doc_id long, text string")
    got = {r.doc_id: r.labels for r in find_licenses(docs).collect()}
    assert got == {1: "mit", 2: ""}
    assert find_licenses(docs.limit(0)).count() == 0


def test_a_license_line_gets_only_its_own_label(spark):
    lines = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "Licensed under the Apache License, Version 2.0": "apache",
        "Released under the MIT License.": "mit",
        "Released under the BSD License.": "bsd",
        "Licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",  # it holds the phrase "cc by" too
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
        "This work is licensed under the Mozilla Public License, version 2.0": "",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    }
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in find_licenses(docs).collect()}
    assert {line: got[i] for i, line in enumerate(lines)} == lines
