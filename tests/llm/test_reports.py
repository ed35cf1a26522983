"""The reports over a data folder against plain Python, on small tables made up for the test."""

import hashlib
import re
import zlib

import numpy as np
from tokenizers import Tokenizer

from tessera.llm import queries
from tessera.llm.personal_data import _luhn

TEXTS = [None, "", "a", "Mail a.b@example.org, call +1 (528) 555-3412", "from 10.0.0.1 to 300.1.1.1 with 4111 1111 1111 1111 é 7@x.yz",
         "<s> Ünïcode \U0001f600 text\n\n" * 900, "word " * 50]


def documents(spark, folder):
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_page_archives(spark, tmp_path):
    big = "<p>é</p>" * 200
    pages = {1: big, 2: "short", 3: None, 4: big, 5: "short", 6: big + "x" * 40_000, 9: big, 10: "y" * 999, 11: "y" * 999, 12: "z" * 1000, 13: "z" * 1000}
    spark.createDataFrame([(i, f"http://a/{i}", h) for i, h in pages.items()], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    want = set()
    for i, html in pages.items():
        body = (html or "").encode()
        last = max(k for k, h in pages.items() if (h or "") == (html or ""))
        again = len(body) >= 1000 and last != i
        want.add((i, len(body), hashlib.sha1(body).hexdigest(), "revisit" if again else "response", last if again else None))
    got = queries.page_archives(spark, str(tmp_path)).collect()
    assert len(got) == len(pages) and {tuple(r)[:5] for r in got} == want


def test_personal_data_digests(spark, tmp_path):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    got = {r.doc_id: r for r in queries.document_personal_data(spark, documents(spark, tmp_path)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        spans = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "") if good(m)] for k, (p, good) in kinds.items()}
        assert [got[i][f"n_{k}"] for k in kinds] == [len(s) for s in spans.values()]
        base = [s for found in spans.values() for s in found]
        assert got[i].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(got[i].spans.split(","))


def test_packed_pieces_and_token_counts(spark, tmp_path):
    folder = documents(spark, tmp_path)
    library = Tokenizer.from_file(queries.vocabulary_path())
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    counts = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in queries.document_tokens(spark, folder).collect()}
    assert counts == {i: (len((t or "").encode()), len(ids[i]), len(ids[i]) > 512) for i, t in enumerate(TEXTS)}
    pieces = sorted(queries.packed_documents(spark, folder).collect(), key=lambda r: (r.doc_id, r.start))
    covered = [0] * len(TEXTS)
    for r in pieces:
        whole = np.array([*ids[r.doc_id], 1], "<u4")
        assert r.start == covered[r.doc_id] and r.doc_tokens == len(whole)
        assert r.ids_crc32 == zlib.crc32(whole[r.start: r.start + r.length].tobytes())
        covered[r.doc_id] += r.length
    assert covered == [len(i) + 1 for i in ids]
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
