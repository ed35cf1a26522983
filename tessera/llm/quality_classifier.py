"""Document quality from its own text and from the sites it comes from, by hierarchical empirical Bayes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.quality_rules import N_CLASSES, _CLASSES, _LETTERS
from tessera.llm.tables import Workspace, small_or_not
from tessera.llm.textbatch import LOWER, WHITE_SPACE, Texts, slices

#: Features are dealt to 2**BITS places of a table, whose size is thus fixed.
BITS = 18
#: Stored places are split below their upper bits; HEAD is the length of the counts before them, in 16 bits.
UPPER = 1 << BITS - 16
HEAD = 2 * UPPER
#: Labelled ids are marked in 2**MARKS bits (16 MB).
MARKS = 27


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of every text as (owner, place).

    They are its words in lower case, and how large the share of each class of characters is and how
    often words follow themselves, both in steps of a factor of two.
    """
    data, n = texts.data, texts.n
    at, end = texts.runs(_LETTERS[data])
    owner = texts.owner(at)
    words = (texts.hashes(LOWER[data], at, end) >> np.uint64(64 - BITS)).astype(np.int64)
    byte_owner = np.repeat(np.arange(n), np.diff(texts.at))
    chars = np.bincount(byte_owner * N_CLASSES + _CLASSES[data], minlength=n * N_CLASSES).reshape(n, -1)[:, :-1]
    starts, ends = texts.runs(~WHITE_SPACE[data])
    raw, raw_owner = texts.hashes(data, starts, ends), texts.owner(starts)
    same = np.bincount(raw_owner[1:][(raw[1:] == raw[:-1]) & (raw_owner[1:] == raw_owner[:-1])], minlength=n)
    shares = np.column_stack([chars / np.maximum(chars.sum(axis=1, keepdims=True), 1), same / np.maximum(np.bincount(raw_owner, minlength=n), 1)])
    steps = np.clip(np.ceil(-np.log2(np.maximum(shares, 1e-9))), 0, 15).astype(np.int64)
    shape = np.arange(shares.shape[1]) * 16 + steps
    both = np.concatenate([owner << BITS | words, (np.arange(n)[:, None] << BITS | shape).ravel()])
    both = np.unique(both)
    return both >> BITS, both & ((1 << BITS) - 1)


def _logistic_regression(x: np.ndarray, good: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of the columns of ``x`` by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), x.T @ (good - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _packed(owner: np.ndarray, place: np.ndarray, n: int) -> pa.Array:
    """The ascending places of each of ``n`` texts, in two bytes each.

    Those are the lower 16 bits; before them stands how many places have each value of the upper bits.
    """
    counts = np.bincount(owner * UPPER + (place >> 16), minlength=n * UPPER).astype(np.uint32)
    starts = np.searchsorted(owner, np.arange(n + 1)) + np.arange(n + 1) * HEAD
    out = np.empty(starts[-1], np.uint16)
    out[(starts[:-1, None] + np.arange(HEAD)).ravel()] = counts.view(np.uint16)
    out[np.arange(len(place)) + (owner + 1) * HEAD] = place & 0xFFFF
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((starts * 2).astype(np.int32)), pa.py_buffer(out)])


def _found(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The features in a batch's column ``found`` as (row, place)."""
    found, n = batch.column("found").cast(pa.binary()), batch.num_rows
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    _, offsets, data = found.buffers()
    starts = np.frombuffer(offsets, np.int32)[found.offset: found.offset + n].astype(np.int64) // 2
    data = np.frombuffer(data, np.uint16, data.size // 2)
    counts = data[(starts[:, None] + np.arange(HEAD)).ravel()].view(np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(n), counts.reshape(n, UPPER).sum(axis=1))
    lower = data[starts[0] + np.arange(len(owner)) + (owner + 1) * HEAD]
    return owner, np.repeat(np.tile(np.arange(UPPER), n), counts) << 16 | lower


def _with_marked_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among ``ids``, and few others.

    Hashed ids are marked in a table of bits of a fixed size that every task gets, so rows without a partner
    are dropped where they lie. The more ids there are, the more others stay; a join must follow.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << MARKS)) + 1  # blocks of bits count from 1
    blocks = ids.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    marks = np.zeros(1 << MARKS - 3, np.uint8)
    for block, bits in blocks.collect():
        marks[(block - 1) * len(bits): block * len(bits)] = np.frombuffer(bits, np.uint8)
    sent = docs.sparkSession.sparkContext.broadcast(marks)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("place").to_numpy() - 1
            yield batch.select(["doc_id", "found"]).filter(pa.array((sent.value[at >> 3] >> (at & 7) & 1).astype(bool)))

    return docs.select("doc_id", "found", place.alias("place")).mapInArrow(marked, "doc_id long, found binary")


def fit(docs: DataFrame, labels: DataFrame, min_z: float = 4.0, n_features: int = 500, sample: int = 20_000) -> tuple[np.ndarray, float, float]:
    """Learn what tells good documents from bad: a weight for every feature, a constant, and the
    share of good documents.

    ``docs`` has ``doc_id`` and ``found``, the places of a document's features as :func:`_packed` stores them. One grouped aggregation counts
    every feature over all labelled documents. The ``n_features`` whose
    shares of good and bad documents differ most, and by at least ``min_z`` standard errors, go into a
    logistic regression over at most ``sample`` labelled documents, those with the smallest hashed ids.
    Where labels of one document differ, the lowest counts.
    """
    known = labels.selectExpr("cast(doc_id as long) doc_id", "good").where("good is not null and doc_id is not null").groupBy("doc_id").agg(F.min("good").alias("good"))
    docs = docs.select("doc_id", "found")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs_ = np.zeros((2, 1 << BITS), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            good = np.array(batch.column("good").to_pylist(), np.int64)
            docs_ += np.bincount(good, minlength=2)
            owner, place = _found(batch)
            np.add.at(counts, (good[owner], place), 1)
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), *(pa.array(np.append(counts[k, seen], docs_[k])) for k in (0, 1))], ["place", "bad", "good"])

    # Only labelled documents' features move to their labels, so what is moved follows the labels at any size.
    labelled = _with_marked_ids(docs, known).join(known.hint("merge"), "doc_id")
    rows = labelled.select("found", "good").mapInArrow(count, "place long, bad long, good long").groupBy("place").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    table = rows.toPandas().set_index("place")  # at most 2**BITS + 1 rows
    weights = np.zeros(1 << BITS)
    if -1 not in table.index or not table.loc[-1].all():
        return weights, 0.0, 0.5
    bad_docs, good_docs = table.loc[-1, ["bad", "good"]]
    table = table.drop(-1)
    bad, good = table["bad"].to_numpy(float), table["good"].to_numpy(float)
    share = (good + bad) / (good_docs + bad_docs)
    error = np.sqrt(share * (1 - share) * (1 / good_docs + 1 / bad_docs))
    z = np.abs(good / good_docs - bad / bad_docs) / np.maximum(error, 1e-12)
    best = np.argsort(-z, kind="stable")[:n_features]
    places = np.sort(table.index.to_numpy()[best[z[best] >= min_z]])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, place = _found(batch)
            told = np.isin(place, places)
            at = np.searchsorted(owner[told], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.ListArray.from_arrays(pa.array(at), pa.array(np.searchsorted(places, place[told])))], ["good", "found"])

    chosen = small_or_not(known.orderBy(F.xxhash64("doc_id")).limit(sample))
    seen = docs.join(chosen, "doc_id").select("found", "good").mapInArrow(pick, "good int, found array<long>").toPandas()  # at most ``sample`` documents
    x = np.zeros((len(seen), len(places) + 1))
    x[:, -1] = 1
    x[np.repeat(np.arange(len(seen)), seen["found"].map(len)), np.concatenate([*seen["found"], np.zeros(0)]).astype(int)] = 1
    learned = _logistic_regression(x, seen["good"].to_numpy(float))
    weights[places] = learned[:-1]
    return weights, float(learned[-1]), float(good_docs / (good_docs + bad_docs))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(sites: DataFrame, prior: float) -> float:
    """How many documents the prior counts for: few if sites differ more than chance explains."""
    mean = F.col("sum") / F.col("n")
    spread = sites.agg(F.sum(F.col("n") * (mean - prior) ** 2) / F.sum("n"), F.count("*") / F.sum("n")).first()
    chance = prior * (1 - prior)
    between = max((spread[0] or 0.0) - chance * float(spread[1] or 0), 1e-4 * chance)
    return max(chance / between - 1, 1.0)


def classify_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", threshold: float = 0.5) -> DataFrame:
    """Judge every document by its text and by what else its site and section hold.

    ``docs`` has ``doc_id``, ``text`` and the columns named by ``host`` and ``path`` (a section of the
    host); ``labels`` has ``doc_id`` and ``good`` (0, 1 or null). Other columns are ignored.

    The text's evidence is how far a logistic regression on its features moves the log-odds that it is
    good (see :func:`fit`). Grouped aggregation then gives every
    host the sum of its documents' probabilities, and every path the same. A document's prior is the mean of
    the others in its path, shrunk towards the mean of the others in its host, itself shrunk towards the mean
    of all; the fewer documents a site has, the more it leans on the level above. How strongly is estimated
    from how much sites differ. Returns one row per input row: ``doc_id``, ``evidence``, ``site_prior``, ``p_good`` and ``kept``
    (``p_good`` at least ``threshold``). Null hosts and paths are sites of their own; a null text is
    empty. Without labels of both kinds all documents get the same value and are kept.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "quality")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(k) for c, k in ((host, "host"), (path, "path"))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, texts in slices(batch.column("text")):
                owner, place = features(texts)
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(i, texts.n) for c in ("doc_id", "host", "path")), _packed(owner, place, texts.n)], ["doc_id", "host", "path", "found"])

    # The texts are read once; what follows works on their features, which are much smaller.
    docs = space.keep(docs.mapInArrow(read, "doc_id long, host string, path string, found binary"))
    weights, constant, prior = fit(docs, labels)
    constant -= float(np.log(prior / (1 - prior)))
    sent = spark.sparkContext.broadcast(weights)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, place = _found(batch)
            evidence = np.bincount(owner, sent.value[place], minlength=batch.num_rows) + constant
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "host", "path")), pa.array(np.clip(evidence, -20, 20))], ["doc_id", "host", "path", "evidence"])

    rows = space.keep(docs.mapInArrow(judge, "doc_id long, host string, path string, evidence double"))
    logistic = lambda x: 1 / (1 + F.exp(-x))
    held = lambda c: F.least(F.greatest(c, F.lit(1e-3)), F.lit(1 - 1e-3))
    probability = logistic(F.col("evidence") + float(np.log(prior / (1 - prior))))
    paths = space.keep(rows.groupBy("host", "path").agg(F.sum(probability).alias("sum"), F.count("*").alias("n")))
    hosts = paths.groupBy("host").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n"))
    mean = paths.agg(F.sum("sum") / F.sum("n")).first()[0]
    mean = min(max(mean if mean is not None else prior, 1e-3), 1 - 1e-3)
    by_host, by_path = _strength(hosts, mean), _strength(paths, mean)
    hosts = hosts.select("host", F.col("sum").alias("host_sum"), F.col("n").alias("host_n"))
    sites = paths.join(hosts, "host").select(F.struct("host", "path").alias("site"), "sum", "n", "host_sum", "host_n")
    out = rows.withColumn("site", F.struct("host", "path")).join(small_or_not(space.keep(sites)), "site")
    others = lambda total, n, strength, above: (F.col(total) - probability + strength * above) / (F.col(n) - 1 + strength)
    out = out.withColumn("site_prior", held(others("sum", "n", by_path, others("host_sum", "host_n", by_host, mean))))
    out = out.withColumn("p_good", logistic(F.col("evidence") + _logit(F.col("site_prior"))))
    return out.select("doc_id", "evidence", "site_prior", "p_good", (F.col("p_good") >= threshold).alias("kept"))
