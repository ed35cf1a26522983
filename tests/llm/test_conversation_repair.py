"""Repairs against a search through all edits, on short made-up conversations."""

import hashlib
import heapq
import random
import re

import pandas as pd

from tessera.llm import conversation_repair as repair

WORD = re.compile(r"[^\x20\x09-\x0D]")


def cheapest(rows):
    """Dijkstra over (cost, edits): the first finished entry is the cheapest, alphabetically first one."""
    seen, faults = set(), []
    for role, text in rows:
        solid = WORD.findall(text or "")
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, edits, i, out = heapq.heappop(heap)
        initials = "".join(r[:1] or "-" for r, _ in out)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return faults, cost, edits, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        if (edits, i, out) in done or not re.fullmatch("s?(ua)*u?", initials):
            continue
        done.add((edits, i, out))
        if len(out) < len(rows) + 2:
            for role in ("user", "assistant"):
                heapq.heappush(heap, (cost + 5, edits + "I", i, out + ((role, ""),)))
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, out))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 * (faults[i] == "truncated")
                heapq.heappush(heap, (cost + more, edits + "K", i + 1, out + ((role, text),)))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 1, edits + "R", i + 1, out + ((other, text),)))


def _turns(rng, n):
    return [(rng.choice(["system", "user", "assistant", "assistant", "user", "tool", ""]), rng.choice(["Hi.", "Yes!", "", " \n", "cut", "Ok? ", "No.", "é."])) for _ in range(n)]


def test_cheapest_edits(spark):
    rng = random.Random(4)
    talks = {i: _turns(rng, rng.randrange(1, 6)) for i in range(150)}
    talks[1000] = [("user", "cut"), ("user", "Hi."), ("assistant", "Yes!")]
    rows = [(i, 2 * k, r, t, "extra") for i, talk in talks.items() for k, (r, t) in enumerate(talk)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    got = {r.conv_id: r for r in repair.audit_conversations(df).collect()}
    assert set(got) == set(talks)
    for i, talk in talks.items():
        faults, cost, edits, digest = cheapest(talk)
        r = got[i]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(talk, talk[1:])]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, edits, digest), talk
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert (r.gaps, r.illegal) == (len(talk) - 1, sum(p not in ("su", "ua", "au") for p in pairs))
    turns = repair.repair_conversations(df, batch_turns=7).orderBy("conv_id", "position").collect()
    for i in talks:
        own = [f"{r.role}:{r.text}" for r in turns if r.conv_id == i]
        assert hashlib.sha256("\n".join(own).encode()).hexdigest() == got[i].repaired_sha256


def test_long_conversation_spans_batches_blocks_and_files(monkeypatch):
    rng = random.Random(5)
    n = 20_000
    rows = pd.DataFrame({"conv_id": 7, "role": rng.choices(["user", "assistant"], k=n), "text": "Hi.", "fault": rng.choices([0, 0, 0, 1, 2, 3], k=n), "missing": 0, "illegal": False})
    rows["initial"] = rows["role"].str[:1]

    def edits(size):
        (talk,) = repair._conversations(iter([rows[i: i + size] for i in range(0, n, size)]))
        return [e for e, _, _ in talk.repaired()], talk.cost

    whole = edits(n)
    monkeypatch.setattr(repair, "MEMORY_BYTES", 64)
    monkeypatch.setattr(repair, "BLOCK", 999)
    assert edits(1234) == whole


def test_nulls_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    df = spark.createDataFrame([(None, 1, "user", "Hi."), (1, None, None, "Hi."), (1, None, "assistant", None), (1, 3, "assistant", "Yes."), (2, None, None, None)], schema)
    got = {r.conv_id: (r.gaps, r.blank, r.illegal, r.cost, r.audit) for r in repair.audit_conversations(df).collect()}
    assert got == {1: (0, 1, 2, 3, "RDK"), 2: (0, 1, 0, 2, "D")}
    assert repair.audit_conversations(df.limit(0)).count() == repair.repair_conversations(df.limit(0)).count() == 0
