"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.tables import Workspace, small_or_not
from tessera.llm.textbatch import mix, shingles, slices

#: Slots of a signature. A prime, so that start + step * j visits every slot once.
SLOTS = 97

#: Sets that are compared with one copy of a hub's set.
HUB_SHARE = 200

#: Documents of a neighbourhood that one task compares at a time.
BLOCK = 128


def super_minhash(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures of sets laid end to end; set i is ``values[at[i]:at[i + 1]]``.

    Every element visits all slots in an order of its own; its rank at the j-th slot lies between
    j and j + 1. Ranks of an element are thus correlated, which spreads small sets evenly over the
    slots and lowers the variance of the estimate. Step j can't improve a set whose slots all hold
    less than j, so its elements drop out early. Empty sets keep the highest value everywhere.
    """
    n = len(at) - 1
    out = np.full(n * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(n), np.diff(at))
    seed = mix(values ^ np.uint64(0x5851F42D4C957F2D))
    slot, step = (seed % np.uint64(SLOTS)).astype(np.int64), ((seed >> np.uint64(20)) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    for j in range(SLOTS):
        rank = (np.uint64(j) << np.uint64(56)) | (mix(values + np.uint64(0x9E3779B97F4A7C15 * (j + 1) % (1 << 64))) >> np.uint64(8))
        np.minimum.at(out, owner * SLOTS + slot, rank)
        open_ = (out.reshape(n, SLOTS).max(axis=1) >> np.uint64(56)) > j if n else np.zeros(0, bool)
        if not (stay := open_[owner]).any():
            break
        if not stay.all():
            owner, values, slot, step = owner[stay], values[stay], slot[stay], step[stay]
        slot = (slot + step) % SLOTS
    return out.reshape(n, SLOTS)


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each ``rows`` neighbouring slots; sets that agree there share the key."""
    bands = SLOTS // rows
    keys = np.zeros((len(signatures), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * np.uint64(3) + signatures[:, k: bands * rows: rows])
    return keys


def _signed(docs: DataFrame, words: int, rows: int) -> DataFrame:
    """Set size, two sums that identify the set, and band keys of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, texts in slices(batch.column("text")):
                values, at = shingles(texts, words)
                n = np.diff(at)
                total = lambda x: np.diff(np.concatenate([[np.uint64(0)], np.cumsum(x)])[at]).view(np.int64)
                keys = band_keys(super_minhash(values, at), rows).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(texts.n + 1, dtype=np.int32) * keys.shape[1]), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, texts.n), pa.array(n), pa.array(total(mix(values + np.uint64(1)))), pa.array(total(mix(values + np.uint64(2)))), lists], ["doc_id", "n_shingles", "s1", "s2", "bands"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, s1 long, s2 long, bands array<long>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """The shingle set of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, texts in slices(batch.column("text")):
                values, at = shingles(texts, words)
                lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(i, texts.n), lists], ["node", "items"])

    return docs.mapInArrow(run, "node long, items array<long>")


def _links_in_block(percent: int):
    """Compare a block's queries with its other sets; one link for each query and component met."""

    def run(block):
        import pandas as pd

        nodes, comps, sizes = block["node"].to_numpy(), block["component"].to_numpy(), block["items"].map(len).to_numpy()
        if not len(nodes):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        flat, owner = np.concatenate(block["items"].to_list()), np.repeat(np.arange(len(nodes)), sizes)
        order = np.argsort(flat, kind="stable")
        flat, owner = flat[order], owner[order]
        found = []
        for q in np.flatnonzero(block["query"].to_numpy()):
            own = np.sort(block["items"].iat[q])
            lo, hi = np.searchsorted(flat, own), np.searchsorted(flat, own, "right")
            runs = hi - lo
            hits = np.repeat(lo - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
            common = np.bincount(owner[hits], minlength=len(nodes))
            near = np.flatnonzero((100 * common >= percent * (sizes + sizes[q] - common)) & (comps != comps[q]))
            found += [(nodes[q], nodes[k]) for k in near[np.unique(comps[near], return_index=True)[1]]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, rows: int = 3) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100, directly or through other documents.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (smallest id of the group) and
    ``kept`` (whether the document is that one). A text that is null or has no words has an empty
    set and is a group of its own; so is a row without id, whose ``component_id`` is null. Rows that
    repeat an id and text get the same answer.

    1. Equal sets fall together by a grouped aggregation; their smallest id stands for them.
    2. Signatures are cut into bands of ``rows`` slots, and sets that share a band meet in a bucket.
       With 32 bands of 3, about one pair in ten thousand million at similarity 0.8 shares none.
    3. In each bucket all sets are compared with one hub, the set that meets most others. Links are
       confirmed on the full sets and joined by union-find, so a group of any size costs one
       comparison per member instead of one per pair.
    4. Sets that share a bucket with a hub but weren't joined to it may still be close to another
       member. They are compared with the hub's whole group, in blocks, within tasks.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    signed = space.keep(_signed(docs, words, rows))
    identity = F.struct("n_shingles", "s1", "s2")
    full = signed.where("n_shingles > 0 and doc_id is not null")
    classes = space.keep(full.groupBy(identity.alias("set")).agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")))
    banded = space.keep(classes.select("node", F.explode("bands").alias("bucket")))
    buckets = space.keep(banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"))
    members = space.keep(banded.join(buckets, "bucket"))
    met = space.keep(members.groupBy("node").agg(F.sum("n").alias("met")))
    members = space.keep(members.join(met, "node"))
    hubs = members.groupBy("bucket").agg((-F.max(F.struct("met", (-F.col("node")).alias("node")))["node"]).alias("hub"))
    starred = space.keep(members.select("bucket", "node", "n").join(hubs, "bucket"))
    texts = docs.withColumnRenamed("doc_id", "node").join(small_or_not(met.select("node")), "node", "left_semi")
    sets = space.keep(_sets(texts, words))

    # A hub's set is sent once for every HUB_SHARE sets that are compared with it.
    # Sets whose sizes alone rule out the similarity are not compared.
    size = classes.select("node", F.col("set.n_shingles").alias("n"))
    pairs = starred.where("node <> hub").select("node", "hub").distinct().join(size, "node").join(size.toDF("hub", "m"), "hub")
    pairs = space.keep(pairs.where(100 * F.least("n", "m") >= percent * F.greatest("n", "m")).select("node", "hub"))
    shares = space.keep(pairs.groupBy("hub").agg(F.ceil(F.count("*") / HUB_SHARE).cast("int").alias("shares")))
    # A short table is sent to the sets, so that these stay in place.
    pairs = space.keep(pairs.join(shares, "hub").select("node", "hub", F.pmod(F.xxhash64("node"), F.col("shares")).cast("int").alias("share")))
    hub_sets = sets.withColumnRenamed("node", "hub").join(small_or_not(shares), "hub").select("hub", "items", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    near = sets.withColumnRenamed("items", "own").join(small_or_not(pairs), "node").join(hub_sets, ["hub", "share"])
    common = F.size(F.array_intersect("own", "items"))
    near = near.where(100 * common >= percent * (F.size("own") + F.size("items") - common))
    links = space.keep(near.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    found = space.keep(connected_components(space, links))

    # What is left: sets in a bucket of three or more that the hub's group didn't take in.
    named = space.keep(met.select("node").join(size, "node").join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "n"))
    apart = starred.where("n > 2").select("node", "hub").distinct().join(named, "node")
    sizes = named.groupBy(F.col("component").alias("group")).agg(F.min("n").alias("least"), F.max("n").alias("most"))
    apart = apart.join(named.select(F.col("node").alias("hub"), F.col("component").alias("group")), "hub")
    apart = apart.where("component <> group").select("group", "node", "component", "n").distinct().join(sizes, "group")
    apart = space.keep(apart.where((100 * F.col("n") >= percent * F.col("least")) & (100 * F.col("most") >= percent * F.col("n"))).select("group", "node", "component"))
    around = apart.select("group").distinct()
    around = named.withColumn("group", F.col("component")).join(around, "group").select("group", "node", "component")
    crowd = space.keep(apart.withColumn("query", F.lit(True)).unionByName(around.withColumn("query", F.lit(False))))
    sizes = crowd.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.ceil(F.sum(F.col("query").cast("int")) / BLOCK).cast("int").alias("parts"))
    dealt = crowd.join(sizes, "group")
    part, block = (F.pmod(F.xxhash64("node", F.lit(k)), F.col(n)).cast("int") for k, n in enumerate(("parts", "blocks")))
    asked = dealt.where("query").withColumn("part", part).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    held = dealt.withColumn("query", F.lit(False)).withColumn("block", block).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    both = space.keep(asked.unionByName(held).select("group", "part", "block", "node", "component", "query"))
    more = sets.join(small_or_not(both), "node").groupBy("group", "part", "block").applyInPandas(_links_in_block(percent), "a long, b long")
    more = space.keep(more)
    if more.take(1):
        stars = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
        found = space.keep(connected_components(space, stars.unionByName(more)))

    named = classes.select("set", "node").join(found, "node", "left").select("set", F.coalesce("component", "node").alias("component"))
    named = space.keep(named)
    out = signed.select("doc_id", "n_shingles", identity.alias("set")).join(named, "set", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
