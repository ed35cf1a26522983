"""License notices in texts, found by an exact set-similarity join in Spark expressions only."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import Workspace

#: Phrases whose words must stand consecutively, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices of which a part of the words is enough, in any order, and their labels.
NOTICES = {
    "licensed under the apache license version": "apache",
    "released under the mit license": "mit",
    "released under the bsd license": "bsd",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under the gnu general public license version": "gpl",
    "licensed under cc by nc": "cc-by-nc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: Words that tell one license from another. A notice that has some is found only where all of them stand.
NAMING = frozenset("apache mit bsd gnu general cc by nc mozilla unencumbered".split())

#: A-Z are lower-cased first, so they don't occur here.
_NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _index(spark, counts: dict[str, int], percent: int) -> DataFrame:
    """The prefix tokens of every template: one row for each token by which it may be found.

    A template's tokens are ordered from the rarest in the corpus to the most frequent. A block
    that holds ``need`` of its n tokens must hold one of the first n - need + 1.
    """
    rows = []
    for templates, share in ((PHRASES, 100), (NOTICES, percent)):
        for text, label in templates.items():
            words = text.split()
            tokens = sorted(set(words), key=lambda t: (counts.get(t, 0), t))
            need = ceil(share * len(tokens) / 100)
            for rank, token in enumerate(tokens[: len(tokens) - need + 1]):
                rows.append(F.struct(*[F.lit(v).alias(k) for k, v in {"word": token, "label": label, "rank": rank, "need": need, "span": len(words), "place": words.index(token), "phrase": share == 100}.items()],
                                     F.array(*map(F.lit, words)).alias("words"), F.array(*map(F.lit, tokens)).alias("tokens"),
                                     F.array(*[F.lit(t) for t in tokens if t in NAMING]).cast("array<string>").alias("naming")))
    return spark.range(1).select(F.explode(F.array(*rows)).alias("t")).select("t.*")


def find_licenses(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Find license phrases and notices in every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A-Z are lower-cased; words are
    runs of letters, digits and non-ASCII characters. :data:`PHRASES` are found where their words
    stand one after the other. :data:`NOTICES` are found wherever one and a half times as many words
    as the notice has hold ``percent`` of its different words, and all of those that name the license
    (:data:`NAMING`); the block that is compared reaches so far to both sides of one of them.

    Tokens of the templates are counted over the whole corpus. Each template is looked up by its
    rarest tokens only (prefix filter); blocks with too few template words are dropped (length
    filter), and so are those whose rarer tokens and the tokens from the matched one on are too few
    (positional filter). The rest is compared in full.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (smallest and largest start of one, else null), ``base_labels``
    and ``labels`` (of phrases, and of everything found; distinct, sorted, comma-joined) and
    ``score`` (largest share of a template found, 0 without any). A null text is empty.
    """
    space = Workspace(docs.sparkSession, "licenses")
    vocabulary = sorted({w for text in [*PHRASES, *NOTICES] for w in text.split()})
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), _NOT_A_WORD), "")
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), words.alias("words"))
    hit = F.transform("words", lambda w, i: F.when(w.isin(vocabulary), F.struct(i.alias("at"), w.alias("word"))))
    rows = space.keep(docs.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.filter(hit, lambda h: h.isNotNull()).alias("hits")))

    counted = rows.select(F.explode("hits.word").alias("word")).groupBy("word").count()
    counts = {r["word"]: r["count"] for r in counted.collect()}  # one row for each template word
    index = _index(docs.sparkSession, counts, percent)
    prefix = sorted(r["word"] for r in index.select("word").distinct().collect())
    widest = 2 * max(len(text.split()) for text in [*PHRASES, *NOTICES])

    # Every prefix token with the template words around it; at most one hit stands at each word.
    around = lambda i: F.slice("hits", F.greatest(i - widest, F.lit(0)) + 1, F.lit(2 * widest + 1))
    found = F.transform("hits", lambda h, i: F.when(h["word"].isin(prefix), F.struct(h["at"].alias("at"), h["word"].alias("word"), around(i).alias("near"))))
    blocks = rows.select("row", F.explode(F.filter(found, lambda x: x.isNotNull())).alias("b")).select("row", "b.*")
    pairs = blocks.join(F.broadcast(index), "word")  # the index is made of the constants above

    start = F.col("at") - F.col("place")
    in_order = F.filter("near", lambda h: (h["at"] >= start) & (h["at"] < start + F.col("span")) & (F.get("words", h["at"] - start) == h["word"]))
    reach = F.ceil(F.col("span") * 1.5).cast("int")
    block = F.array_distinct(F.transform(F.filter("near", lambda h: F.abs(h["at"] - F.col("at")) < reach), lambda h: h["word"]))
    pairs = pairs.withColumn("block", F.when(F.col("phrase"), F.transform(in_order, lambda h: h["word"])).otherwise(block))
    pairs = pairs.where(F.size("block") >= F.when(F.col("phrase"), F.col("span")).otherwise(F.col("need")))
    rarer = F.size(F.array_intersect(F.slice("tokens", F.lit(1), F.col("rank")), F.col("block")))
    pairs = pairs.where(rarer + F.size("tokens") - F.col("rank") >= F.col("need"))
    common = F.size(F.array_intersect("tokens", "block"))
    named = F.size(F.array_except("naming", "block")) == 0
    pairs = pairs.where((common >= F.col("need")) & named).select("row", "label", "phrase", start.cast("long").alias("start"), (common / F.size("tokens")).alias("share"))

    base = lambda c: F.when(F.col("phrase"), F.col(c))
    joined = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    per_row = pairs.groupBy("row").agg(F.count(base("start")).alias("n_base"), F.min(base("start")).alias("first_word"), F.max(base("start")).alias("last_word"),
                                       joined(base("label")).alias("base_labels"), joined(F.col("label")).alias("labels"), F.max("share").alias("score"))
    out = rows.select("row", "doc_id", "n_words").join(per_row, "row", "left")
    return out.select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
                      *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")], F.coalesce("score", F.lit(0.0)).alias("score"))
