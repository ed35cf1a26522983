"""Pack tokenised documents into training sequences of fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tessera.llm.vocabulary import encoder, read_vocabulary


class OpenWindows:
    """Open windows by how much room they have left, under a segment tree over the room."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.tree = [0] * (2 * self.leaves)  # open windows below each node
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += by
            node >>= 1

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the window with the least room that holds ``length``: its room and number."""
        node = length + self.leaves
        while not self.tree[node]:
            while node & 1:  # the right child: go up until there is something to the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.tree[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return room, self.windows[room].pop()


def best_fit(lengths: np.ndarray, size: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Pack documents of the given lengths, longest piece first, each into the tightest window.

    Documents longer than a window are first cut into full windows and a rest. Returns pieces as
    (document, start, length, window, offset), and the number of windows.
    """
    pieces, rests, n = [], [], 0
    for i, length in enumerate(lengths.tolist()):
        full = length // size * size
        for start in range(0, full, size):
            pieces.append((i, start, size, n, 0))
            n += 1
        if length > full:
            rests.append((length - full, i, full))
    rests.sort(key=lambda x: (-x[0], x[1]))
    windows = OpenWindows(size)
    for length, i, start in rests:
        room, window = windows.tightest(length) or (size, n)
        n += window == n
        pieces.append((i, start, length, window, size - room))
        if room > length:
            windows.add(room - length, window)
    return pieces, n


def pack_documents(docs: DataFrame, vocabulary_path: str, size: int = 2048, end_id: int = 1, buffer_tokens: int = 8_000_000) -> DataFrame:
    """Tokenise documents and pack them by best-fit decreasing into sequences of ``size`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document's ids are those of
    the vocabulary's own library, followed by ``end_id``, so a null or empty text has one token.
    Each task packs its own documents, ``buffer_tokens`` at a time, so memory is bounded and nothing
    is shuffled. Returns one row per piece: ``doc_id``, ``start`` (its place in the document),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (its place in the sequence). Every id lies in exactly one piece, and the pieces of a
    sequence follow each other without gaps; what is missing at its end is padding.
    """
    content = read_vocabulary(docs.sparkSession, vocabulary_path)
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content.value)
        sequence = TaskContext.get().partitionId() << 33

        def packed(ids: list, tokens: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            pieces, n = best_fit(np.array([len(t) for t in tokens]), size)
            for k in range(0, len(pieces), 1000):
                rows = [(ids[i], start, length, tokens[i][start: start + length].tobytes(), len(tokens[i]), sequence + window, offset) for i, start, length, window, offset in pieces[k: k + 1000]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if name == "ids" else pa.int64()) for name, c in zip(names, zip(*rows))], names)
            sequence += n

        ids, tokens, n = [], [], 0
        for batch in batches:
            for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                own = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                ids.append(i)
                tokens.append(own)
                n += len(own)
                if n >= buffer_tokens:
                    yield from packed(ids, tokens)
                    ids, tokens, n = [], [], 0
        if ids:
            yield from packed(ids, tokens)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
