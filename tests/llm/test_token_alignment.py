"""Token alignments against plain byte ranges over made-up texts in several scripts."""

import os
import random
import string
import time
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm.token_alignment import Aligner, _pieces, _token_bytes, align_tokens, score_links
from tessera.llm.vocabulary import encoder, vocabulary

FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _ranges(sizes):
    ends = np.cumsum(sizes).tolist()
    return list(zip([0, *ends], ends))


def _expected(texts):
    first, second = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    spelled = {i: t for t, i in vocabulary(open(FIRST, "rb").read()).ids.items()}
    found = {}
    for i, text in texts.items():
        found[i] = (0, 0, "", Counter())
        if not text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        b_bytes = [bytes([int(p[3:-1], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(b, second.id_to_piece(b))]
        if b"".join(b_bytes) != b" " + text.encode():
            continue
        ra, rb = _ranges([len(spelled[k]) for k in a]), _ranges([len(x) for x in b_bytes])
        links = Counter((x, y) for x, (s, e) in zip(a, ra) for y, (u, v) in zip(b, rb) if s < v and u < e)
        shared, groups, last = sorted({e for _, e in ra} & {e for _, e in rb}), [], 0
        for end in shared:
            side = lambda ids, ranges: ",".join(str(k) for k, (s, e) in zip(ids, ranges) if last <= s and e <= end)
            groups.append(side(a, ra) + "|" + side(b, rb))
            last = end
        found[i] = (len(a), len(b), ";".join(groups), links)
    return found


def test_groups_and_links(spark):
    rng = random.Random(6)
    parts = ["the ", "quick ", "Übermut", "  ", "\n\t", "naïve", "日本語", "😀", " don't", "12345", "<s>", "<|endoftext|>", "...", "ing ", "á", "\x00", " "]
    texts = {i: "".join(rng.choices(parts, k=rng.randrange(25))) for i in range(120)} | {500: None, 501: "a ▁ b", 502: "x" * 3000, 503: "the quick the"}
    want = _expected(texts)
    held, top = Counter(p for *_, links in want.values() for p in links), defaultdict(int)
    for (a, _), n in held.items():
        top[a] = max(top[a], n)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, pairs string").repartition(3)
    for r in score_links(align_tokens(docs, FIRST, SECOND)).collect():
        n_a, n_b, groups, links = want[r.doc_id]
        assert (r.n_a, r.n_b, r.groups, r.n_groups) == (n_a, n_b, groups, groups.count(";") + bool(groups)), texts[r.doc_id]
        assert (r.n_links, r.count_sum) == (sum(links.values()), sum(n * held[p] for p, n in links.items()))
        assert r.n_best == sum(n for p, n in links.items() if held[p] == top[p[0]])
    assert want[501][0] == 0 and score_links(align_tokens(docs.limit(0), FIRST, SECOND)).count() == 0


def test_very_long_white_space_has_the_library_ids():
    content, library = open(FIRST, "rb").read(), Tokenizer.from_file(FIRST)
    for text in (" " * 1_500_000 + "x", "a" + "\n " * 600_000, "<|endoftext|> a"):
        assert encoder(content)(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_aligning_new_words_takes_less_time_than_reading_them():
    rng = random.Random(8)
    text = " ".join("".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(20_000))  # made up: no word recurs
    content = open(FIRST, "rb").read()
    model, pieces = _pieces(open(SECOND, "rb").read())
    encode, aligner = encoder(content, plain=True), Aligner(_token_bytes(content), pieces)

    def seconds(work):
        start = time.process_time()
        return work(), time.process_time() - start

    def align():
        links, *upto = aligner.links(a, b)
        return aligner.groups(a, b, *upto)

    (a, b), reading = seconds(lambda: (encode(" " + text), np.array(model.encode(text))))
    assert min(seconds(align)[1] for _ in range(3)) < reading
