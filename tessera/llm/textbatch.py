"""Words, lines and shingles of many texts at once, as flat numpy arrays.

The functions work on the UTF-8 bytes of an Arrow column, so no Python object is made per word.
Words and lines are told apart by 64-bit hashes: a polynomial over randomised byte values,
followed by a bit mixer. The odds that two different words of a text share a hash are far below
one in a billion even for texts of a million words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are worked through in slices of about this many bytes; a longer text is a slice alone. What
#: needs many bytes of memory for each byte of text is done in parts of this size even then.
SLICE_BYTES = 1 << 18

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, for one part of a slice."""
    make = lambda b: np.concatenate([[np.uint64(1)], np.cumprod(np.full(SLICE_BYTES, b, np.uint64))])
    return make(_BASE), make(_INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Texts:
    """A slice of texts: ``data`` holds their bytes, text i lies in ``at[i]:at[i + 1]``."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        self.data, self.at, self.n = data, at, len(at) - 1

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.at, positions, "right") - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes that are ``inside``, never across texts."""
        first = np.zeros(len(self.data) + 1, bool)
        first[self.at] = True
        before = np.concatenate([[False], inside, [False]])
        starts = before[1:] & (~before[:-1] | first)
        ends = before[:-1] & (~before[1:] | first)
        return np.flatnonzero(starts), np.flatnonzero(ends)

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each ``data[start:end]``; both are in ascending order."""
        (up, down), carried = _powers(), np.uint64(0)
        at_start, at_end, back = (np.zeros(len(starts), np.uint64) for _ in range(3))
        for part in range(0, len(data) + 1, SLICE_BYTES):
            own = data[part: part + SLICE_BYTES]
            here = _BYTE_VALUES[own]
            here *= up[: len(own)]
            here *= np.uint64(pow(_BASE, part, 1 << 64))
            total = np.concatenate([[carried], here])
            np.cumsum(total, out=total)
            for places, out in ((starts, at_start), (ends, at_end)):
                i, j = np.searchsorted(places, [part, part + SLICE_BYTES])
                out[i:j] = total[places[i:j] - part]
            i, j = np.searchsorted(starts, [part, part + SLICE_BYTES])
            back[i:j] = down[starts[i:j] - part] * np.uint64(pow(_INVERSE, part, 1 << 64))
            carried = total[-1]
        return mix((at_end - at_start) * back)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        return np.array([np.count_nonzero(marked[i:j]) for i, j in zip(self.at, self.at[1:])], np.int64)

    def tally(self, classes: np.ndarray, n: int) -> np.ndarray:
        """How many bytes of each of ``n`` classes each text has; ``classes`` maps a byte to its class."""
        out = np.zeros((self.n, n), np.int64)
        for k, (i, j) in enumerate(zip(self.at, self.at[1:])):
            for part in range(i, j, SLICE_BYTES):
                out[k] += np.bincount(classes[self.data[part: min(part + SLICE_BYTES, j)]], minlength=n)
        return out


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, Texts]]:
    """(index of the first text, :class:`Texts`) for slices of a string column; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(at, at[i] + SLICE_BYTES, "right")) - 1)
        yield i, Texts(data[at[i]: at[j]], at[i: j + 1] - at[i])
        i = j


def shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` lower-cased words, sorted within each text.

    Returns the hashes and where each text's begin. A text with fewer words has one shingle, its
    whole word sequence; a text without words has none.
    """
    data = LOWER[texts.data]
    starts, ends = texts.runs(~WHITE_SPACE[texts.data])
    words = texts.hashes(data, starts, ends)
    first = np.searchsorted(starts, texts.at)  # of each text's words
    n = np.diff(first)
    taken = np.minimum(np.maximum(n - size + 1, n > 0), n)
    sets, at = [], [0]
    joined = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        joined = mix(joined * np.uint64(3) + padded[k: k + len(words)])
    for i in np.flatnonzero((n > 0) & (n < size)):
        whole = np.uint64(n[i])
        for w in words[first[i]: first[i + 1]]:
            whole = mix(np.array([whole * np.uint64(5) + w]))[0]
        joined[first[i]] = whole
    for i in range(texts.n):
        own = np.unique(joined[first[i]: first[i] + taken[i]])
        sets.append(own)
        at.append(at[-1] + len(own))
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.array(at)
