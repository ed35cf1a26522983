"""Exact token counts by rank-synchronous merging of many words at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tessera.llm.vocabulary import PRE_TOKENS, Vocabulary, read_vocabulary, vocabulary

#: Words whose counts a worker remembers before it starts afresh, and characters taken at a time.
MEMORY_WORDS, STEP_CHARS = 1_000_000, 2_000_000


def count_symbols(words: list[bytes], vocab: Vocabulary) -> np.ndarray:
    """How many tokens each byte string becomes.

    All words lie end to end in one array of symbols. In every round each word merges all places of
    its lowest-ranked pair at once; words without a pair left to merge leave the arrays.
    """
    size = len(vocab.ids) + len(vocab.special) + 1
    pairs = vocab.first * size + vocab.second
    order = np.argsort(pairs)
    pairs, none = pairs[order], len(pairs)

    lengths = np.array([len(w) for w in words], np.int64)
    out = lengths.copy()
    symbols = vocab.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), lengths)
    while len(symbols) > 1:
        key = np.append(np.where(word[1:] == word[:-1], symbols[:-1] * size + symbols[1:], -1), -1)
        place = np.minimum(np.searchsorted(pairs, key), none - 1)
        rank = np.where(pairs[place] == key, order[place], none)
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        lengths = np.diff(starts, append=len(word))
        lowest = np.minimum.reduceat(rank, starts)
        going = np.repeat(lowest < none, lengths)
        hit = going & (rank == np.repeat(lowest, lengths))
        # A run of hits is one symbol repeated: every other pair of it can merge.
        at = np.arange(len(hit))
        run = np.maximum.accumulate(np.where(hit & ~np.concatenate([[False], hit[:-1]]), at, 0))
        hit &= (at - run) % 2 == 0
        symbols = np.where(hit, vocab.merged[np.where(hit, rank, 0)], symbols)
        out -= np.bincount(word[hit], minlength=len(out))
        stay = going & ~np.concatenate([[False], hit[:-1]])
        symbols, word = symbols[stay], word[stay]
    return out


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 512) -> DataFrame:
    """Count the tokens of every text exactly as the vocabulary's own library does.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``vocabulary_path`` names a
    byte-level BPE file of the ``tokenizers`` library. Strings of special tokens in a text count as
    one token each; none is added at its ends. Returns one row per input row: ``doc_id``,
    ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens). A null text
    counts as empty.
    """
    content = read_vocabulary(docs.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, cut, known = vocabulary(content.value), regex.compile(PRE_TOKENS).findall, {}
        special = regex.compile("|".join(map(regex.escape, sorted(vocab.special, key=len, reverse=True))) or r"(?!)")

        def counted(ids: list, texts: list[str]) -> pa.RecordBatch:
            nonlocal known
            if len(known) > MEMORY_WORDS:
                known = {}
            extra = [len(special.findall(t)) for t in texts]
            words = [[w for part in special.split(t) for w in cut(part)] if n else cut(t) for t, n in zip(texts, extra)]
            new = list(set().union(*words).difference(known))
            known.update(zip(new, count_symbols([w.encode() for w in new], vocab).tolist()))
            n = pa.array([sum(map(known.__getitem__, w)) + k for w, k in zip(words, extra)], pa.int64())
            size = pa.array([len(t.encode()) for t in texts], pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), size, n, pa.array([x > limit for x in n.to_pylist()], pa.bool_())], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

        for batch in batches:
            ids, texts, chars = [], [], 0
            for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(i)
                texts.append(text.as_py() or "")
                chars += len(texts[-1])
                if chars > STEP_CHARS:
                    yield counted(ids, texts)
                    ids, texts, chars = [], [], 0
            if ids:
                yield counted(ids, texts)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
