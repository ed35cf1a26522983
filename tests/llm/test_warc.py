"""Pages written to archives and read back; broken archives made up for the test."""

import gzip
import hashlib
from pathlib import Path

from tessera.llm.warc import chunked, read_archives, unchunked, write_archives


def test_round_trip(spark, tmp_path):
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 300
    rows = [(1, "http://a/\r\nx", big, 0), (2, None, big, 0), (5, "http://b/", big, 0), (5, "http://b/", big, 0), (3, "u", None, 0), (4, "u", "short", 0), (6, "u", "short", 0), (None, "u", big + "!", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    write_archives(pages, str(tmp_path / "w"), "2024-03-01T00:00:00Z", segment_bytes=1000, chunk_bytes=77)
    got = sorted(read_archives(spark, str(tmp_path / "w")).collect(), key=lambda r: r.record_id)
    assert len(got) == 7 and all(r.complete for r in got)
    by = {r.record_id: r for r in got}
    assert bytes(by["<urn:page:5>"].payload).decode() == big and by["<urn:page:5>"].type == "response"
    for i in (1, 2):
        r = by[f"<urn:page:{i}>"]
        assert (r.type, r.refers_to, r.stated_bytes) == ("revisit", "<urn:page:5>", len(big.encode()))
        assert r.digest == "sha1:" + hashlib.sha1(big.encode()).hexdigest()
    assert [bytes(by[f"<urn:page:{i}>"].payload) for i in (3, 4, 6)] == [b"", b"short", b"short"]
    write_archives(pages.limit(0), str(tmp_path / "none"), "2024-03-01T00:00:00Z")
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_different_pages_that_share_an_id_are_all_written(spark, tmp_path):
    big = "<p>page</p>" * 200
    rows = [(5, "a", big), (5, "b", big), (5, "a", big), (5, "a", "other"), (5, None, "other"), (7, "a", "x"), (3, "a", big), (None, "n", big)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"), "2024-03-01T00:00:00Z")
    got = {r.record_id: r for r in read_archives(spark, str(tmp_path / "w")).collect()}
    body = lambda r: bytes(got[r.refers_to].payload if r.type == "revisit" else r.payload).decode()
    pages = sorted((i.split("/")[0].strip("<>"), r.uri or "", body(r)) for i, r in got.items() if "no-page" not in i)
    assert pages == sorted((f"urn:page:{i}", url or "", html) for i, url, html in set(rows) if i)
    assert len(got) == 7 and "<urn:page:5>" in got and sum(r.type == "revisit" for r in got.values()) == 3


def test_missing_segments_and_broken_chunks(spark, tmp_path):
    def record(kind, name, block, *more):
        head = "\r\n".join(["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {name}", *more, f"Content-Length: {len(block)}"])
        return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(b"".join([
        record("continuation", "b2", b"lo\r\n0\r\n\r\n", "WARC-Segment-Origin-ID: b", "WARC-Segment-Number: 2", f"WARC-Segment-Total-Length: {len(http) + 15}"),
        record("response", "b", http + b"5\r\nhel", "WARC-Segment-Number: 1"),
        record("response", "c", http + b"5\r\nhel", "WARC-Segment-Number: 1"),
        record("response", "d", http + b"9\r\nhel\r\n0\r\n\r\n"),
    ]))
    got = {r.record_id: (r.payload and bytes(r.payload), r.complete) for r in read_archives(spark, str(tmp_path)).collect()}
    assert got == {"b": (b"hello", True), "c": (None, False), "d": (None, False)}


def test_archives_are_limited_by_bytes(spark, tmp_path):
    folder = str(tmp_path / "w")
    rows = [(i, "u", chr(97 + i % 26) * 20_000 + str(i)) for i in range(200)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), folder, "2024-03-01T00:00:00Z", archive_bytes=1_000_000)
    sizes = [len(gzip.decompress(f.read_bytes())) for f in Path(folder).glob("*.gz")]
    assert len(sizes) > 1 and max(sizes) < 128 * (1_000_000 // 128 + 21_000)
    assert sorted(bytes(r.payload).decode() for r in read_archives(spark, folder).collect()) == sorted(r[2] for r in rows)


def test_an_archive_cut_short_gives_the_records_before_the_cut(spark, tmp_path):
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: %d\r\nContent-Length: 24\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhello\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record % 1 + (record % 2)[:-9])
    (tmp_path / "headers.warc").write_bytes((record % 6)[:40])
    (tmp_path / "by-record.warc.gz").write_bytes(gzip.compress(record % 3) + gzip.compress(record % 4) + gzip.compress(record % 5)[:-30])
    assert {r.record_id: bytes(r.payload) for r in read_archives(spark, str(tmp_path)).collect()} == dict.fromkeys("134", b"hello")


def test_chunks():
    for n in (0, 1, 7, 8, 50):
        assert unchunked(chunked(b"x" * n, 7)) == b"x" * n
