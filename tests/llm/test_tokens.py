"""Token counts and packing against the tokenizers library, with a small vocabulary made for this test."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from tessera.llm.packing import best_fit, pack_documents
from tessera.llm.token_counts import count_tokens

PIECES = ["the", "there", " the", "aaa", "a", "  ", " ", "\n", "\t ", "é", "日本", "don't", "12", "3", "<end>", "<", "!?", " ", "x" * 40]


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    """Path of a byte-level vocabulary with a few merges, and the library's own tokenizer for it."""
    tokens = ["<pad>", "<end>", *sorted(pre_tokenizers.ByteLevel.alphabet())]
    merges = [("t", "h"), ("a", "a"), ("h", "e"), ("th", "e"), ("Ġ", "the"), ("aa", "a"), ("r", "e"), ("1", "2"), ("x", "x"), ("xx", "xx"), ("Ã", "©"), ("Ġ", "Ġ")]
    tokens += [a + b for a, b in merges]
    library = Tokenizer(models.BPE({t: i for i, t in enumerate(tokens)}, merges))
    library.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    library.add_special_tokens([AddedToken("<pad>", special=True, normalized=False), AddedToken("<end>", special=True, normalized=False)])
    path = str(tmp_path_factory.mktemp("vocabulary") / "small.json")
    library.save(path)
    return path, library


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    odd = [None, "", " ", "<end><end>", "the " * 30_000, "a" * 5_001]
    return odd + ["".join(rng.choice(PIECES) for _ in range(rng.randint(1, 120))) for _ in range(200)]


def documents(spark, texts):
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, "the", 0), (7, texts[7], 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)


def test_counts_equal_the_library(spark, vocabulary, texts):
    path, library = vocabulary
    docs = documents(spark, texts)
    got = count_tokens(docs, path).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        text = "the" if r.doc_id is None else texts[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 512), text[:200]
    assert count_tokens(docs.limit(0), path).count() == 0


def test_packed_pieces_give_back_every_document(spark, vocabulary, texts):
    path, library = vocabulary
    docs = documents(spark, texts).where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path, size=64, buffer_tokens=9000).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(range(len(texts)))
    for i, own in pieces.items():
        ids = library.encode(texts[i] or "", add_special_tokens=False).ids + [1]
        own.sort()
        assert [x for _, part, _ in own for x in part] == ids
        assert [start for start, _, _ in own] == np.cumsum([0] + [len(part) for _, part, _ in own])[:-1].tolist()
        assert {n for _, _, n in own} == {len(ids)}
    for own in sequences.values():
        own.sort()
        assert [at for at, _ in own] == np.cumsum([0] + [n for _, n in own])[:-1].tolist()
        assert sum(n for _, n in own) <= 64
    assert pack_documents(docs.limit(0), path).count() == 0


def test_pieces_go_to_the_tightest_window():
    rng = random.Random(6)
    lengths = [rng.choice([1, 5, 16, 17, rng.randint(1, 60)]) for _ in range(400)]
    pieces, n = best_fit(np.array(lengths), 16)
    room = {}
    for i, start, length, window, offset in pieces:
        left = [r for r in room.values() if r >= length]
        assert 16 - offset == (room[window] if window in room else 16)
        assert 16 - offset == min(left, default=16) or length == 16
        room[window] = 16 - offset - length
    assert n == len(room) and sum(length for _, _, length, _, _ in pieces) == sum(lengths)
