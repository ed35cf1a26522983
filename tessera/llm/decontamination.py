"""Benchmark questions in documents, found by templates that ignore numbers, names and units."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import Workspace, small_or_not
from tessera.llm.textbatch import LOWER, Texts, mix, slices

#: Units of measure, in lower case; one counts as a unit only after a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ton tons pound pounds ml l liter liters litre litres "
    "s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
    "percent dollar dollars cent cents euro euros degree degrees watt watts volt volts kmh mph"
).split()

#: Hashes that stand for a number, a unit and a name in a template.
NUMBER, UNIT, NAME = (np.uint64(k) for k in (11, 13, 17))

#: Bits of the filter of benchmark windows that is sent to every task; its size is fixed.
FILTER_BITS = 24

_byte = lambda chars: np.isin(np.arange(256), list(chars))
_DIGIT, _UPPER, _MARK, _POINT = _byte(range(48, 58)), _byte(range(65, 91)), _byte(b".!?:;\n"), _byte(b".,")
_LETTER = _UPPER | _byte(range(97, 123)) | _byte(range(128, 256))


def canonical(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template tokens of every text: owner, template hash, and the hash of the token's own text.

    Tokens are numbers (with inner points and commas) and runs of letters. Numbers, units after a
    number, and names (capitalised words inside a sentence) become placeholders.
    """
    data = texts.data
    digit = _DIGIT[data]
    inner = _POINT[data] & np.concatenate([[False], digit[:-1]])[: len(data)] & np.concatenate([digit[1:], [False]])[: len(data)]
    (n_at, n_end), (w_at, w_end) = texts.runs(digit | inner), texts.runs(_LETTER[data])
    at, end = np.concatenate([n_at, w_at]), np.concatenate([n_end, w_end])
    number = np.arange(len(at)) < len(n_at)
    order = np.argsort(at)
    at, end, number = at[order], end[order], number[order]
    # Capitals from À to Þ have the bytes 195, 128 to 158; small letters lie 32 further on.
    accented = np.concatenate([[False], data[:-1] == 195])[: len(data)] & (data >= 128) & (data <= 158) & (data != 151)
    owner, own = texts.owner(at), texts.hashes(LOWER[data] + 32 * accented.astype(np.uint8), at, end)
    first = np.diff(owner, prepend=-1) != 0
    marks = np.flatnonzero(_MARK[data])
    inside = ~first & (np.searchsorted(marks, at) == np.searchsorted(marks, np.concatenate([[0], end[:-1]])[: len(at)]))
    after_number = ~first & np.concatenate([[False], number[:-1]])[: len(at)]
    units = " ".join(UNITS).encode()
    known = Texts(np.frombuffer(units, np.uint8), np.array([0, len(units)]))
    known = known.hashes(known.data, *known.runs(_LETTER[known.data]))
    large = np.concatenate([_UPPER[data] | np.append(accented[1:], False)[: len(data)], [False]])
    capital = inside & ~number & _UPPER[data[at]] & ~large[at + 1] & (end > at + 1) if len(at) else number
    template = np.select([number, after_number & np.isin(own, known), capital], [NUMBER, UNIT, NAME], own)
    return owner, template, own


def _keys(tokens: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` tokens from each place on; empty if there are fewer."""
    n = max(len(tokens) - length + 1, 0)
    key = np.zeros(n, np.uint64)
    for k in range(length):
        key = mix(key * np.uint64(3) + tokens[k: k + n])
    return key


def _windows(id_name: str, length: int, least: int, passes: np.ndarray | None = None, short: Iterable[int] = ()):
    """Windows of ``length`` tokens, as a task function.

    Each is listed as a template with at least ``least`` literal tokens, then with its names as
    literals, then with its own words only, as far as these differ. So a copy in other letter case,
    where names can't be told from words, still shares the later forms. Each has its hash, its place,
    and the hashes of what its placeholders stand for (0: a literal).

    Without ``passes`` the texts are items. An item's windows are those whose template has enough
    literals, or all if none has; an item with fewer than ``length`` tokens is one window. Documents
    list only windows that pass the filter, and once each those of the ``short`` lengths.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, texts in slices(batch.column("text")):
                owner, template, own = canonical(texts)
                bit = lambda key: key >> np.uint64(64 - FILTER_BITS)
                known = lambda key: (passes[bit(key) >> np.uint64(3)] >> (bit(key) & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

                def listed(at: np.ndarray, key: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
                    place = at - np.searchsorted(owner, owner[at])
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.view(np.int64).ravel()))
                    return pa.RecordBatch.from_arrays([batch.column(id_name).slice(i, texts.n).take(pa.array(owner[at])), pa.array(key[at].view(np.int64)), pa.array(place), lists], [id_name, "window", "place", "slots"])

                for size in range(1, length) if passes is None else short:
                    key = _keys(own, size)
                    good = owner[: len(key)] == owner[size - 1:][: len(key)]
                    if passes is None:
                        good &= np.bincount(owner, minlength=1)[owner[: len(key)]] == size
                        at = np.flatnonzero(good)
                    else:
                        at = np.flatnonzero(good & known(key))
                        at = at[np.unique(np.stack([owner[at].astype(np.uint64), key[at]]), axis=1, return_index=True)[1]]
                    if len(at):
                        yield listed(at, key, np.zeros((len(at), size), np.uint64))

                n = len(owner) - length + 1
                if n <= 0:
                    continue
                within = lambda marked: np.diff(np.concatenate([[0], np.cumsum(marked)])[[np.arange(n), np.arange(n) + length]], axis=0)[0]
                whole = owner[:n] == owner[length - 1:]
                if passes is None:
                    enough = whole & (within(template >= 100) >= least)
                    whole &= enough | ~np.isin(owner[:n], owner[:n][enough])
                before = None
                for tokens in (template, np.where(template == NAME, own, template), own):
                    slot = tokens < 100
                    good = whole & (length - within(slot) >= least)
                    if before is not None:
                        good &= within(before != tokens) > 0
                    before, key = tokens, _keys(tokens, length)
                    if passes is not None:
                        good &= known(key)
                    at = np.flatnonzero(good)
                    if len(at):
                        yield listed(at, key, np.where(slot, own, np.uint64(0))[at[:, None] + np.arange(length)])

    return run, f"{id_name} long, window long, place long, slots array<long>"


def find_leaks(docs: DataFrame, benchmark: DataFrame, length: int = 8, share: float = 0.5) -> DataFrame:
    """Find documents that hold a benchmark item, word for word or with other numbers and names.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are
    ignored. Both are turned into templates (see :func:`canonical`) and joined on the hashes of their
    windows of ``length`` tokens, at least half of them literal; windows also meet where only the letter
    case tells them apart. Windows that lie equally far apart
    in both texts form one alignment. It counts if its slots are consistent: what the item repeats,
    the document repeats. A document leaks an item if such alignments cover ``share`` of the item's
    windows. An item without half-literal windows (a sum, a series of numbers) is looked up by all its
    windows word for word, and one with fewer tokens as a whole. Texts without any token are never found.

    Returns one row per leaked pair: ``doc_id``, ``item_id``, ``covered`` (share of the windows) and
    ``changed`` (whether numbers, names or units differ from the item's). Rows that repeat a document or
    item add nothing; rows without id are left out.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "leaks")
    run, schema = _windows("item_id", length, length // 2)
    items = benchmark.selectExpr("cast(item_id as long) item_id", "text").where("item_id is not null").mapInArrow(run, schema).distinct()
    items = space.keep(items.withColumnsRenamed({"place": "item_place", "slots": "item_slots"}))
    # At most 2**FILTER_BITS / 64 numbers, however many windows the benchmark has.
    bit = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    words = items.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(window, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toPandas()
    filled = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    filled[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    sent = spark.sparkContext.broadcast(filled.tobytes())
    short = [r["size"] for r in items.select(F.size("item_slots").alias("size")).where(F.col("size") < length).distinct().collect()]  # fewer than length

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = np.frombuffer(sent.value, np.uint8)
        return _windows("doc_id", length, length // 2, passes, short)[0](batches)

    found = docs.selectExpr("cast(doc_id as long) doc_id", "text").where("doc_id is not null").mapInArrow(filtered, schema.replace("item_id", "doc_id"))
    found = space.keep(found).join(small_or_not(items), "window")
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda s: s["item_slots"] != 0)
    aligned = found.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.collect_set("item_place").alias("places"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
    aligned = aligned.where(F.size("pairs") == F.size(F.array_distinct("pairs.item_slots")))
    covered = aligned.groupBy("doc_id", "item_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("n"), F.max(F.exists("pairs", lambda p: p["item_slots"] != p["slots"])).alias("changed"))
    windows = items.groupBy("item_id").agg(F.countDistinct("item_place").alias("of"))
    out = covered.join(windows, "item_id").withColumn("covered", F.col("n") / F.col("of"))
    return out.where(F.col("covered") >= share).select("doc_id", "item_id", "covered", "changed")
