"""Web pages written as WARC archives and read back, with segmented records put together."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import Workspace, small_or_not

_RECORDS = "record_id string, type string, date string, uri string, digest string, refers_to string, origin string, segment int, total long, block binary"
_HEADERS = {"warc-record-id": "record_id", "warc-type": "type", "warc-date": "date", "warc-target-uri": "uri", "warc-payload-digest": "digest", "warc-refers-to": "refers_to", "warc-segment-origin-id": "origin", "warc-segment-number": "segment", "warc-segment-total-length": "total"}

_RECORD_END = b"\r\n\r\n"


def chunked(body: bytes, size: int) -> bytes:
    """Frame a body as HTTP chunks."""
    parts = [b"%x\r\n%b\r\n" % (len(c), c) for c in (body[i: i + size] for i in range(0, len(body), size))]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(data: bytes) -> bytes:
    """Take the body out of HTTP chunks; raises ValueError where the framing is broken."""
    parts, at = [], 0
    while True:
        end = data.index(b"\r\n", at)
        size = int(data[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = data[end + 2: end + 2 + size]
        if len(part) < size or data[end + 2 + size: end + 4 + size] != b"\r\n":
            raise ValueError("broken chunk")
        parts.append(part)
        at = end + 4 + size


def _record(block: bytes, **headers: object) -> bytes:
    lines = [f"{k.replace('_', '-')}: {v}" for k, v in headers.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def _named(space: Workspace, pages: DataFrame) -> DataFrame:
    """Equal rows once, with ``copy`` to tell apart rows that share an id; it is empty for one of them.

    Only rows that repeat an id are shuffled. Null isn't an id.
    """
    again = space.keep(pages.where("page_id is not null").groupBy("page_id").count().where("count > 1").select("page_id"))
    plain = pages.withColumn("copy", F.lit(""))
    if not again.take(1):
        return plain
    again = small_or_not(again)
    copy = F.concat(F.sha1(F.encode("url", "utf-8")), F.sha1(F.encode("html", "utf-8")))
    shared = space.keep(pages.join(again, "page_id", "left_semi").dropDuplicates(["page_id", "url", "html"]).withColumn("copy", copy))
    first = space.keep(shared.groupBy("page_id").agg(F.min("copy").alias("first")))
    shared = shared.join(first, "page_id").withColumn("copy", F.when(F.col("copy") == F.col("first"), "").otherwise(F.col("copy")))
    return plain.join(again, "page_id", "left_anti").select(plain.columns).unionByName(shared.select(plain.columns))


def write_archives(pages: DataFrame, folder: str, date: str, revisit_bytes: int = 1000, segment_bytes: int = 1 << 20,
                   chunk_bytes: int = 1 << 13, archive_bytes: int = 1 << 27) -> None:
    """Write every page as a WARC record into compressed archives in a new folder.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Among pages with equal
    HTML of at least ``revisit_bytes`` bytes, the one with the largest id is stored and the others
    refer to it. Payloads are framed as HTTP chunks, and a block longer than ``segment_bytes`` is
    continued in further records. Null HTML is empty; a null or malformed url is left out or put on
    one line. Equal rows are written once; of different rows that share an id, all but one have a
    record id that goes on after the page's, as in ``<urn:page:5/...>``. Every task writes its own archives,
    and starts a new one after about ``archive_bytes`` bytes before compression.
    """
    space = Workspace(pages.sparkSession, "archives")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("url", "html")])
    pages = _named(space, pages).withColumn("digest", F.sha1(F.encode("html", "utf-8")))
    long_enough = F.octet_length("html") >= revisit_bytes
    stored = space.keep(pages.where(long_enough).groupBy("digest").agg(F.max(F.struct("page_id", "copy")).alias("stored"), F.count("*").alias("n")).where("n > 1").select("digest", F.col("stored.page_id").alias("stored_id"), F.col("stored.copy").alias("stored_copy")))
    pages = pages.join(stored, "digest", "left")
    page_name = lambda page, copy: f"page:{page}/{copy}" if copy else f"page:{page}"
    line_bytes = max(archive_bytes // 128, 1)  # records are handed to the writer in lines of about this size
    line = lambda records: pa.RecordBatch.from_arrays([pa.array([_RECORD_END.join(records)], pa.binary())], ["record"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n, ready, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for row in map(dict, (zip(batch.schema.names, v) for v in zip(*(c for c in batch.columns)))):
                page, copy, url, html, digest, stored_id, stored_copy = (row[k].as_py() for k in ("page_id", "copy", "url", "html", "digest", "stored_id", "stored_copy"))
                n += 1
                name = page_name(page, copy) if page is not None else f"no-page:{task}-{n}"
                own = {"WARC_Record_ID": f"<urn:{name}>", "WARC_Date": date, "WARC_Target_URI": " ".join(url.split()) if url else None, "WARC_Payload_Digest": f"sha1:{digest}", "Content_Type": "application/http; msgtype=response"}
                http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                if stored_id is not None and (stored_id, stored_copy) != (page, copy):
                    block = http + b"Content-Length: %d\r\n\r\n" % len(html.encode())
                    records = [_record(block, WARC_Type="revisit", **own, WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", WARC_Refers_To=f"<urn:{page_name(stored_id, stored_copy)}>")]
                else:
                    block = http + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(html.encode(), chunk_bytes)
                    parts = [block[i: i + segment_bytes] for i in range(0, len(block), segment_bytes)]
                    records = [_record(parts[0], WARC_Type="response", **own, WARC_Segment_Number=1 if len(parts) > 1 else None)]
                    for k, part in enumerate(parts[1:], start=2):
                        records.append(_record(part, WARC_Type="continuation", WARC_Record_ID=f"<urn:{name}:{k}>", WARC_Date=date, WARC_Segment_Origin_ID=f"<urn:{name}>", WARC_Segment_Number=k, WARC_Segment_Total_Length=len(block) if k == len(parts) else None))
                for record in records:
                    ready.append(record)
                    size += len(record)
                    if size >= line_bytes:
                        yield line(ready)
                        ready, size = [], 0
        if ready:
            yield line(ready)

    # A text file whose line end is the end of a WARC record; the writer passes the bytes through.
    lines = pages.mapInArrow(run, "record binary").select(F.col("record").cast("string").alias("value"))
    lines.write.option("lineSep", _RECORD_END.decode()).option("compression", "gzip").option("maxRecordsPerFile", 128).text(folder)


class _Unpacked(io.RawIOBase):
    """The bytes of an archive compressed as a whole or record by record, up to where it was cut short."""

    def __init__(self, content: bytes):
        self.content, self.at, self.member, self.ready = memoryview(content), 0, None, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self.ready and (self.member or self.content[self.at: self.at + 2] == b"\x1f\x8b"):
            part = self.content[self.at: self.at + (1 << 14)]
            if not part:
                break
            self.member = self.member or zlib.decompressobj(31)
            self.ready = memoryview(self.member.decompress(part))
            self.at += len(part) - len(self.member.unused_data)
            if self.member.eof:
                self.member = None
        n = min(len(buffer), len(self.ready))
        buffer[:n], self.ready = self.ready[:n], self.ready[n:]
        return n


def _records(content: bytes) -> Iterator[dict]:
    """The whole records of an archive, unpacked one after the other."""
    file = io.BufferedReader(_Unpacked(content), 1 << 16) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines after a record
        row, length = {}, None
        while line := file.readline().strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            if key.lower() == "content-length":
                length = int(value)
            elif name := _HEADERS.get(key.lower()):
                row[name] = int(value) if name in ("segment", "total") else value.strip()
        if length is None:  # cut short inside its headers
            continue
        row["block"] = file.read(length)
        if len(row["block"]) == length:
            yield row


def read_records(spark: SparkSession, folder: str, batch_bytes: int = 1 << 23) -> DataFrame:
    """The records of all archives in a folder, continuation records included.

    A task holds one archive as it is stored and about ``batch_bytes`` of unpacked records. Of an archive that
    was cut short, the records before the cut are returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.split()[0], {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]]) for f in _RECORDS.split(", ")])
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for row in _records(content.as_py()):
                    rows.append(row)
                    size += len(row["block"]) + 500  # its headers
                    if size >= batch_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, _RECORDS)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Whole responses and revisits of all archives in a folder.

    Continuation records are grouped by the record they continue and ordered by segment number.
    A record is ``complete`` if its segments follow each other from 1 without a gap, add up to the
    total length that the last one states, and hold well-formed HTTP; else its payload is null.
    Returns ``record_id``, ``type``, ``date``, ``uri``, ``digest``, ``refers_to``, ``payload`` (the body without
    chunk framing), ``stated_bytes`` (a Content-Length in the HTTP headers) and ``complete``.
    """
    records = read_records(spark, folder)
    segment = F.struct(F.coalesce("segment", F.lit(1)).alias("segment"), "total", "block")
    about = ["type", "date", "uri", "digest", "refers_to"]
    whole = records.where("segment is null").select("record_id", *about, F.array(segment).alias("segments"), F.lit(False).alias("cut"))
    parts = records.where("segment is not null").groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in about], F.sort_array(F.collect_set(segment)).alias("segments"), F.lit(True).alias("cut"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, stated = [], []
            for segments, cut in zip(batch.column("segments"), batch.column("cut").to_pylist()):
                segments = segments.as_py()
                block = b"".join(s["block"] for s in segments)
                head, _, body = block.partition(b"\r\n\r\n")
                good = [s["segment"] for s in segments] == list(range(1, len(segments) + 1)) and (not cut or segments[-1]["total"] == len(block))
                length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
                try:
                    payloads.append((unchunked(body) if re.search(rb"(?im)^transfer-encoding:\s*chunked", head) else body) if good else None)
                except ValueError:
                    payloads.append(None)
                stated.append(int(length[1]) if length else None)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("record_id", *about)), pa.array(payloads, pa.binary()), pa.array(stated, pa.int64()), pa.array([p is not None for p in payloads])], ["record_id", *about, "payload", "stated_bytes", "complete"])

    schema = "record_id string, " + ", ".join(f"{c} string" for c in about) + ", payload binary, stated_bytes long, complete boolean"
    return whole.unionByName(parts).mapInArrow(run, schema)
