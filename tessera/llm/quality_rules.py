"""Quality rules: repetition counts, and how far a text strays from its language's usual make-up."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import Workspace, small_or_not
from tessera.llm.textbatch import LOWER, WHITE_SPACE, Texts, mix, slices

#: Function words of English, German, French and Spanish; all other words count as one class.
COMMON_WORDS = (
    "the of and to in is that for it was with as on be by at this are from or an not "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "le la les et des du un une est que dans qui par pour au sur pas plus avec "
    "el los las de en y a del se por con una su para es al lo como o"
).split()

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: Classes of characters, by byte: a-z, A-Z, symbols, white space, sentence marks, other ASCII
#: characters, and the first byte of any other character. Digits and the later bytes of a character
#: are left out: how many numbers a text has says nothing about its language.
_CLASSES = np.full(256, 5)
_CLASSES[97:123], _CLASSES[65:91], _CLASSES[_SYMBOLS] = 0, 1, 2
_CLASSES[WHITE_SPACE] = 3
_CLASSES[[ord(c) for c in ".,;:'\"()-?"]] = 4
_CLASSES[192:] = 6
_CLASSES[48:58] = _CLASSES[128:192] = 7
N_CLASSES = 8  # the last is the one left out


def _hash_of(words: list[str]) -> np.ndarray:
    data = " ".join(words).encode()
    texts = Texts(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    return texts.hashes(texts.data, *texts.runs(~WHITE_SPACE[texts.data]))


def _again(owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each item's key occurs earlier in its text, and whether it occurs elsewhere in it."""
    order = np.lexsort((keys, owner))
    same = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    later, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return later, twice


def measure(texts: Texts, common: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of every text; ``common`` holds the sorted hashes of the common words."""
    data, n = texts.data, texts.n
    space, starts_char = WHITE_SPACE[data], (data & 0xC0) != 0x80
    starts, ends = texts.runs(~space)
    owner, words = texts.owner(starts), texts.hashes(data, starts, ends)
    n_words = np.bincount(owner, minlength=n)

    lines_at, lines_end = texts.runs(data != 10)
    full = np.searchsorted(ends, lines_at, "right") < np.searchsorted(starts, lines_end)  # it has a word
    line_owner = texts.owner(lines_at[full])
    later, _ = _again(line_owner, texts.hashes(data, lines_at[full], lines_end[full]))

    inside = np.flatnonzero(owner[2:] == owner[:-2]) if len(words) > 2 else np.zeros(0, int)
    key = words[:0]
    if len(inside):
        key = mix(mix(words[inside] * np.uint64(3) + words[inside + 1]) * np.uint64(3) + words[inside + 2])
    _, twice = _again(owner[inside], key)
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[inside[twice] + k] = True

    at, end = texts.runs(_LETTERS[data])
    plain, plain_owner = texts.hashes(LOWER[data], at, end), texts.owner(at)
    place = np.minimum(np.searchsorted(common, plain), len(common) - 1)
    place = np.where(common[place] == plain, place, len(common))
    return {
        "n_words": n_words, "word_chars": texts.count(starts_char & ~space), "n_symbols": texts.count(_SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_owner[later], minlength=n), "n_repeat_words": np.bincount(owner[covered], minlength=n),
        "chars": texts.tally(_CLASSES, N_CLASSES)[:, :-1],
        "common": np.bincount(plain_owner * (len(common) + 1) + place, minlength=n * (len(common) + 1)).reshape(n, -1),
    }


def _measured(docs: DataFrame) -> DataFrame:
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.unique(_hash_of(COMMON_WORDS))
        for batch in batches:
            for i, texts in slices(batch.column("text")):
                found = measure(texts, common)
                columns = [batch.column(c).slice(i, texts.n) for c in ("doc_id", "lang")] + [pa.array(found[c]) for c in counts]
                for c in ("chars", "common"):
                    share = found[c] / np.maximum(found[c].sum(axis=1, keepdims=True), 1)
                    columns.append(pa.ListArray.from_arrays(pa.array(np.arange(texts.n + 1, dtype=np.int32) * share.shape[1]), pa.array(share.ravel())))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", *counts, "chars", "common"])

    return docs.mapInArrow(run, "doc_id long, lang string, " + ", ".join(f"{c} long" for c in counts) + ", chars array<double>, common array<double>")


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two distributions, from 0 (equal) to 1 (nothing in common)."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    parts = F.zip_with(p, q, lambda x, y: (part(x, (x + y) / 2) + part(y, (x + y) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def quality_rules(docs: DataFrame, max_char_distance: float = 0.18, max_word_distance: float = 0.5,
                  min_words: int = 50, prior_docs: int = 100) -> DataFrame:
    """Judge every document by repetition and by its distance from its language's usual make-up.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored. For each language,
    the median shares of character classes and of common words over all its documents with at least
    ``min_words`` words are the reference; medians stay put when a part of the corpus is junk.
    Languages with few documents lean towards the medians of all, which count as ``prior_docs``
    documents. A document is kept if it has ``min_words`` words
    (shorter ones are too short for a histogram), if at most half of its words lie in repeated
    three-word windows, and if both Jensen-Shannon distances stay within their limits.

    Returns one row per input row: ``doc_id``, the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``, ``base_failed`` (too short or too repetitive),
    ``char_distance``, ``word_distance`` and ``kept``. A null or empty text has counts of 0 and fails.
    Documents without language share one reference.
    """
    space = Workspace(docs.sparkSession, "quality-rules")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("lang", F.lit("")).alias("lang"))
    rows = space.keep(_measured(docs))
    sizes = {"chars": N_CLASSES - 1, "common": len(set(COMMON_WORDS)) + 1}
    middle = [F.array(*[F.percentile_approx(F.col(c)[i], 0.5, 1000) for i in range(n)]).alias(c) for c, n in sizes.items()]
    long_enough = rows.where(F.col("n_words") >= min_words)
    whole = long_enough.agg(*middle).select(*[F.col(c).alias(f"all_{c}") for c in sizes])
    mixed = lambda c: F.zip_with(c, f"all_{c}", lambda x, y: x * F.col("n") + y * prior_docs)
    share = lambda c: F.transform(mixed(c), lambda x: x / F.aggregate(mixed(c), F.lit(0.0), lambda a, y: a + y))
    usual = long_enough.groupBy("lang").agg(F.count("*").alias("n"), *middle).join(F.broadcast(whole))  # whole is one row
    usual = space.keep(usual.select("lang", *[share(c).alias(f"usual_{c}") for c in sizes]))
    out = rows.join(small_or_not(usual), "lang", "left")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    out = out.withColumns({"base_failed": failed, "char_distance": jensen_shannon(F.col("chars"), F.col("usual_chars")), "word_distance": jensen_shannon(F.col("common"), F.col("usual_common"))})
    near = (F.col("char_distance") <= max_char_distance) & (F.col("word_distance") <= max_word_distance)
    kept = ~F.col("base_failed") & F.coalesce(near, F.lit(True))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "char_distance", "word_distance", kept.alias("kept"))
