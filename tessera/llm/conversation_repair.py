"""Repair the structure of conversations: missing, repeated, blank and mislabelled turns.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. The cheapest edits that lead there are found by dynamic programming along the turns,
which a task reads in order. A conversation may be longer than memory: what is kept of each turn
(its edits for each state, and its text) moves to a temporary file of the task when it grows.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of a conversation that stay in memory before they move to a file, and turns traced at a time.
MEMORY_BYTES, BLOCK = 8 << 20, 1 << 18

WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Where a repaired conversation can stand: nothing yet, after a system turn, a user turn, a full pair.
START, SYSTEM, USER, PAIR = range(4)
COMPLETE = (START, PAIR)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIR, (PAIR, "u"): USER}

#: Costs of the edits: keep, give another role, delete, insert an empty turn; and of a cut-off turn that stays.
EDITS = "KRDI"
RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

#: Faults of a turn, by number.
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)


def _due(state: int) -> tuple[str, int]:
    """The role that a new turn must have in a state, and the state after it."""
    return ("assistant", PAIR) if state == USER else ("user", USER)


def _after_inserts(state: int, n: int) -> int:
    for _ in range(n):
        state = _due(state)[1]
    return state


@lru_cache(1 << 16)
def advance(costs: tuple, order: tuple, initial: str, fault: int) -> tuple[int, tuple, tuple, int]:
    """Take one turn into account.

    ``costs`` holds each state's cost above the cheapest one (None: can't be reached), ``order`` the
    states in the alphabetical order of their edits so far. No edit string so far begins another one, so
    that order decides every later tie. Returns how much the cheapest cost grew, the new costs and order,
    and for each state a byte that tells its last state, the turns inserted there, and the edit.
    Costs above the cheapest are bounded, so few different calls ever occur and all are remembered.
    """
    best = {}
    for rank, state in enumerate(order):
        for inserts in range(3):
            at = _after_inserts(state, inserts)
            moves = [("D", DELETE, at)]
            if fault not in (BLANK, DUPLICATE):
                stays = CUT_OFF * (fault == TRUNCATED)
                moves.append(("R", RELABEL + stays, _due(at)[1]))
                if (at, initial) in _NEXT:
                    moves.append(("K", stays, _NEXT[at, initial]))
            for edit, cost, to in moves:
                way = (costs[state] + INSERT * inserts + cost, rank, "I" * inserts + edit, state | inserts << 2 | EDITS.index(edit) << 4)
                best[to] = min(best.get(to, way), way)
    least = min(way[0] for way in best.values())
    order = tuple(sorted(best, key=lambda s: best[s][1:3]))
    costs = tuple(best[s][0] - least if s in best else None for s in range(4))
    return least, costs, order, sum(best[s][3] << 8 * s for s in best)


class Conversation:
    """One conversation on its way through a task."""

    def __init__(self, conv_id: int):
        self.conv_id, self.n = conv_id, 0
        self.cost, self.costs, self.order = 0, (0, None, None, None), (START,)
        self.steps, self.turns = (SpooledTemporaryFile(MEMORY_BYTES) for _ in range(2))
        self.counts = np.zeros(5, np.int64)

    def add(self, initials: list[str], faults: list[int], turns: tuple[list[str], list[str]], counts: np.ndarray) -> None:
        steps = np.empty(len(initials), np.uint32)
        for i, (initial, fault) in enumerate(zip(initials, faults)):
            more, self.costs, self.order, steps[i] = advance(self.costs, self.order, initial, fault)
            self.cost += more
        self.n += len(steps)
        self.counts += counts
        self.steps.write(steps.tobytes())
        pickle.dump(turns, self.turns)

    def edits(self) -> tuple[SpooledTemporaryFile, int]:
        """Trace the cheapest way back: a file with one byte per turn, and the turns inserted at the end."""
        ways = [(self.costs[s] + INSERT * n, rank, n, s) for rank, s in enumerate(self.order) for n in range(3) if _after_inserts(s, n) in COMPLETE]
        more, _, at_end, state = min(ways)
        self.cost += more
        found = SpooledTemporaryFile(MEMORY_BYTES)
        for start in range((self.n - 1) // BLOCK * BLOCK, -1, -BLOCK):
            self.steps.seek(4 * start)
            block = np.frombuffer(self.steps.read(4 * BLOCK), np.uint32).tolist()
            own = bytearray(len(block))
            for i in range(len(block) - 1, -1, -1):
                step = block[i] >> 8 * state & 255
                state, own[i] = step & 3, step >> 2
            found.seek(start)
            found.write(own)
        found.seek(0)
        return found, at_end

    def repaired(self) -> Iterator[tuple[str, str | None, str | None]]:
        """(edit, role, text) of every edit in order; a deleted turn has neither role nor text."""
        edits, at_end = self.edits()
        state = START
        self.turns.seek(0)
        left = self.n
        while left:
            roles, texts = pickle.load(self.turns)
            left -= len(roles)
            for step, role, text in zip(edits.read(len(roles)), roles, texts):
                for _ in range(step & 3):
                    new, state = _due(state)
                    yield "I", new, ""
                edit = EDITS[step >> 2]
                if edit == "D":
                    yield edit, None, None
                    continue
                if edit == "R":
                    role = _due(state)[0]
                state = _NEXT[state, role[0]]
                yield edit, role, text
        for _ in range(at_end):
            new, state = _due(state)
            yield "I", new, ""

    def close(self) -> None:
        self.steps.close()
        self.turns.close()


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[Conversation]:
    """Conversations of a partition sorted by conversation and turn; each may span many batches."""
    current = None
    for rows in batches:
        ids = rows["conv_id"].to_numpy()
        starts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1)) if len(ids) else []
        initials, faults, roles, texts = (rows[c].to_list() for c in ("initial", "fault", "role", "text"))
        fault = rows["fault"].to_numpy()
        counts = np.stack([rows["missing"], fault == BLANK, fault == DUPLICATE, fault == TRUNCATED, rows["illegal"]]).astype(np.int64)
        counts = np.add.reduceat(counts, starts, axis=1) if len(ids) else counts
        for k, (i, j) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            if current is None or current.conv_id != ids[i]:
                if current:
                    yield current
                current = Conversation(int(ids[i]))
            current.add(initials[i:j], faults[i:j], (roles[i:j], texts[i:j]), counts[:, k])
    if current:
        yield current


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """Turns with their faults, one conversation after the other, each in order.

    One shuffle by conversation serves the search for repeated turns, the look at neighbours and the repair.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "role"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text)
    rows = rows.where("conv_id is not null").repartition("conv_id")
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    rows = rows.withColumn("nth", nth)
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    row = Window.partitionBy("conv_id").orderBy(*order)
    initial = F.substring("role", 1, 1)
    solid = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(solid == "", BLANK).when(F.col("nth") > 1, DUPLICATE).when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(FINE)
    missing = F.greatest(F.col("turn") - F.lag("turn").over(row) - 1, F.lit(0))
    illegal = ~F.concat(F.lag(initial).over(row), initial).isin("su", "ua", "au")
    return rows.select("conv_id", "role", "text", initial.alias("initial"), fault.alias("fault"), missing.alias("missing"),
                       F.coalesce(illegal, F.lit(False)).alias("illegal"), "turn").sortWithinPartitions("conv_id", *order).drop("turn")


def repair_conversations(turns: DataFrame, batch_turns: int = 10_000) -> DataFrame:
    """The repaired conversations, turn by turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken
    by number (missing numbers first), then by role and text. Returns ``conv_id``, ``position`` (from 0),
    ``role``, ``text`` and ``edit``: K kept, R given another role, I inserted. Blank and repeated turns are
    deleted, others where that is cheapest; a conversation that loses all turns has no rows. A null text
    is blank, a null role is none of the known ones, and rows without ``conv_id`` are left out.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, rows = ["conv_id", "position", "role", "text", "edit"], []
        for conversation in _conversations(batches):
            position = 0
            for edit, role, text in conversation.repaired():
                if edit != "D":
                    rows.append((conversation.conv_id, position, role, text, edit))
                    position += 1
                if len(rows) >= batch_turns:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            conversation.close()
        yield pd.DataFrame(rows, columns=names)

    return _sorted_turns(turns).mapInPandas(run, "conv_id long, position long, role string, text string, edit string")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What was wrong with every conversation, what its repair costs, and a digest of the result.

    Takes the same rows as :func:`repair_conversations`. Returns one row per conversation: ``conv_id``,
    ``gaps`` (turn numbers that are missing between the first and last), the number of ``blank``,
    ``duplicate``, ``truncated`` turns (each counts once, for its first fault) and of ``illegal`` neighbours
    (roles that can't follow each other), ``cost``, ``audit`` (the letters of the cheapest edits, the
    alphabetically first ones on ties) and ``repaired_sha256`` of the repaired ``role:text`` lines.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for conversation in _conversations(batches):
            digest, audit, between = hashlib.sha256(), [], b""
            for edit, role, text in conversation.repaired():
                audit.append(edit)
                if edit != "D":
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            conversation.close()
            rows.append((conversation.conv_id, *conversation.counts.tolist(), conversation.cost, "".join(audit), digest.hexdigest()))
            if len(rows) >= 1000:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        yield pd.DataFrame(rows, columns=names)

    return _sorted_turns(turns).mapInPandas(run, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
