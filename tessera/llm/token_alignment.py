"""Align the tokens of two tokenizers over the same texts.

Both tokenizers read the whole text, so their tokens spell the same bytes. The ends of all tokens cut these
into stretches, each inside one token of either side: a stretch is a link. Where tokens of both sides end
together, a group ends. Arrays hold a whole text's ends, so the work for a token doesn't depend on how rare
its words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import Workspace, small_or_not
from tessera.llm.vocabulary import encoder, read_vocabulary, vocabulary

#: Characters taken at a time.
STEP_CHARS = 1_000_000

#: An id pair as one number: the first tokenizer's id times this, plus the second's.
PAIR = 1 << 32


@lru_cache(2)
def _pieces(content: bytes):
    """The ``sentencepiece`` processor of a model file's content, and the bytes of each piece."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    as_bytes = lambda i, p: bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
    return model, [as_bytes(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]


@lru_cache(2)
def _token_bytes(content: bytes) -> list[bytes]:
    vocab = vocabulary(content)
    known = {i: t for t, i in vocab.ids.items()} | {i: t.encode() for t, i in vocab.special.items()}
    return [known.get(i, b"") for i in range(max(known) + 1)]


class Aligner:
    """Lines up the ids of two tokenizers, given the bytes of each one's tokens."""

    def __init__(self, first: list[bytes], second: list[bytes]):
        self.sizes = [np.array([len(t) for t in side]) for side in (first, second)]
        # Each id with a comma before it, in eight bytes, so that one number holds what is written for a token.
        self.written = np.array([b",%d" % i for i in range(max(len(first), len(second)))], "S8").view(np.uint64)

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The id pairs whose bytes overlap, in order, and how many tokens of each side end up to each shared end.

        Both id sequences spell the same bytes, at least one.
        """
        ends = np.zeros(self.sizes[0][a].sum() + 1, np.uint8)
        for side, size, ids in zip((1, 2), self.sizes, (a, b)):
            ends[np.cumsum(size[ids])] += side
        ends = ends[ends > 0]
        # The tokens that ended before a stretch are as many as the place of the token it lies in.
        a_at, b_at = (np.cumsum(side, dtype=np.int64) - side for side in (ends & 1, ends >> 1))
        shared = np.flatnonzero(ends == 3)
        return a[a_at].astype(np.int64) * PAIR + b[b_at], a_at[shared] + 1, b_at[shared] + 1

    def groups(self, a: np.ndarray, b: np.ndarray, a_upto: np.ndarray, b_upto: np.ndarray) -> str:
        """The ids between shared ends as text, given the tokens up to each end as :meth:`links` counts them."""
        a_size, b_size = np.diff(a_upto, prepend=0), np.diff(b_upto, prepend=0)
        text = np.empty(len(a) + len(b), np.uint64)
        text[np.arange(len(a)) + np.repeat(b_upto - b_size, a_size)] = self.written[a]
        text[np.arange(len(b)) + np.repeat(a_upto, b_size)] = self.written[b]
        marks = text.view(np.uint8)[::8]
        marks[a_upto - a_size + b_upto - b_size] = ord(";")
        marks[a_upto + b_upto - b_size] = ord("|")
        marks[0] = 0
        return text.tobytes().translate(None, b"\0").decode()


def align_tokens(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """Groups of tokens that cover the same bytes, and the id pairs that overlap, for every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``first_path`` names a byte-level
    BPE file, which reads a space and the text; ``second_path`` a ``sentencepiece`` model, which adds the
    space itself. Strings of special tokens are plain text. Returns one row per input row: ``doc_id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups`` (``a1,a2|b1;a3|b2``: the ids on both
    sides of each group), ``pairs`` (distinct links, first id times 2**32
    plus the second) and ``times`` (how often each occurs). A text that is null, empty or not spelled in
    full by the second model has no tokens: counts of 0 and an empty ``groups``.
    """
    contents = [read_vocabulary(docs.sparkSession, p) for p in (first_path, second_path)]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
    types = [pa.int64()] * 5 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = (c.value for c in contents)
        encode, (model, pieces) = encoder(first, plain=True), _pieces(second)
        aligner = Aligner(_token_bytes(first), pieces)

        def aligned(ids: list, texts: list[str]) -> pa.RecordBatch:
            rows = []
            for i, text, b in zip(ids, texts, model.encode(texts, num_threads=1)):
                if not text or b"".join(map(pieces.__getitem__, b)) != b" " + text.encode():
                    rows.append((i, 0, 0, 0, 0, "", [], []))
                    continue
                a = encode(" " + text)
                b = np.array(b)
                links, *upto = aligner.links(a, b)
                pairs, times = np.unique(links, return_counts=True)
                rows.append((i, len(a), len(b), len(upto[0]), len(links), aligner.groups(a, b, *upto), pairs, times))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            ids, texts, chars = [], [], 0
            for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(i)
                texts.append(text.as_py() or "")
                chars += len(texts[-1])
                if chars > STEP_CHARS:
                    yield aligned(ids, texts)
                    ids, texts, chars = [], [], 0
            if ids:
                yield aligned(ids, texts)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>")


def score_links(aligned: DataFrame) -> DataFrame:
    """Compare each text's links with those of the whole corpus.

    ``aligned`` is what :func:`align_tokens` returns. A pair counts once for every text that holds it.
    Returns its columns without ``pairs`` and ``times``, with ``n_best`` (links whose pair counts most among
    all pairs of its first id, ties included) and ``count_sum`` (the pairs' counts over all links).

    A text holds a pair at most once, so even the commonest pair has no more rows than there are texts.
    """
    space = Workspace(aligned.sparkSession, "alignment")
    aligned = space.keep(aligned.withColumn("_row", F.monotonically_increasing_id()))
    counts = space.keep(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("held")))
    first = F.shiftright("pair", 32)
    top = counts.groupBy(first.alias("a")).agg(F.max("held").alias("top"))
    counts = space.keep(counts.withColumn("a", first).join(top, "a").select("pair", "held", (F.col("held") == F.col("top")).alias("best")))
    links = aligned.select("_row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("n"))))
    links = links.toDF("_row", "pair", "n").join(small_or_not(counts), "pair")
    scores = links.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("held")).alias("count_sum"))
    out = aligned.drop("pairs", "times").join(scores, "_row", "left").drop("_row")
    return out.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("n_best", "count_sum")})
