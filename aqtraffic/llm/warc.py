"""WARC archives of web pages: writing with segments and revisits, and reassembly when reading.

Pages become ``response`` records: an HTTP head and the payload in chunked transfer framing. Of pages
with equal payloads one is stored, the others are ``revisit`` records that refer to it. A record longer
than a segment goes on in ``continuation`` records, which name the first one as their origin.

Reading puts the segments of each origin in order, checks their numbers and the stated total length, and
removes the chunked framing. Archives are gzip files written and read by Spark, so they may lie in any
store; one file is read by one task, and the number of records in a file is bounded.

Defined cases: a null payload is empty; a null id is kept; a null address becomes one made from the id;
rows sharing an id come back each for itself; a broken record comes back with ``complete`` false
and no payload; a table without rows gives archives without records.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import column, id_back, id_of, kept, new_folder, read

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNK = 4096
RECORDS_A_FILE = 20_000
RECORD_ID = re.compile(r"<urn:page:(-?\d+)(?:#[\d./]+)?>")
PARSED = "id long, type string, refers_to long, digest string, origin string, segment int, total long, block binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    """Chunked transfer framing of a payload."""
    parts = [payload[k: k + size] for k in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked framing, extensions and trailers ignored; ValueError if it is broken."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        if line < 0:
            raise ValueError("the framing ends early")
        size = int(body[at:line].split(b";")[0], 16)
        at = line + 2
        if not size:
            return b"".join(parts)
        parts.append(body[at: at + size])
        at += size
        if body[at: at + 2] != b"\r\n" or size < 0:
            raise ValueError("a chunk has another length than stated")
        at += 2


def _record(kind: str, record_id: str, block: bytes, more: dict[str, object]) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": record_id, **more, "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r"  # the writer ends each row with a line feed


def records(page: int, capture: str, url: str | None, payload: bytes, refers_to: int | None, segment: int, date: str) -> Iterator[bytes]:
    """The records of one page, without their last line feed. ``capture`` tells rows apart that share an id."""
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page}")
    common = {"WARC-Date": date, "WARC-Target-URI": target}
    first = f"<urn:page:{page}#{capture}>"
    about = {**common, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if refers_to is not None:
        about |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield _record("revisit", first, b"", about)
        return
    about["Content-Type"] = "application/http;msgtype=response"
    block = HTTP_HEAD + chunked(payload)
    if len(block) <= segment:
        yield _record("response", first, block, about)
        return
    for k, at in enumerate(range(0, len(block), segment), 1):
        part = block[at: at + segment]
        last = {"WARC-Segment-Total-Length": len(block)} if at + segment >= len(block) else {}
        if k == 1:
            yield _record("response", first, part, {**about, "WARC-Segment-Number": 1})
        else:
            yield _record("continuation", f"<urn:page:{page}#{capture}/{k}>", part, {**common, "WARC-Segment-Origin-ID": first, "WARC-Segment-Number": k, **last})


def write_archives(pages: DataFrame, path: str, segment: int = 1 << 20, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archives of ``page_id``, ``url`` and ``html`` in the new folder ``path``.

    Of equal payloads of at least ``least_bytes`` bytes, the page of largest id is stored.
    """
    rows = pages.select(id_of("page_id").alias("id"), column("url").cast("string").alias("url"), F.coalesce(column("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    digest = F.when(F.length("payload") >= least_bytes, F.sha1("payload"))
    stored = rows.groupBy(digest.alias("of")).agg(F.max("id").alias("stored")).where("of is not null")
    told = rows.withColumn("digest", digest).join(stored, F.col("digest") == F.col("of"), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, rows = TaskContext.get().partitionId(), itertools.count()
        for batch in batches:
            ids, urls, payloads, stored = (batch.column(c) for c in ("id", "url", "payload", "stored"))
            for at in range(0, len(ids), 500):
                out = []
                for k in range(at, min(at + 500, len(ids))):
                    page, other = ids[k].as_py(), stored[k].as_py()
                    out += records(page, f"{task}.{next(rows)}", urls[k].as_py(), payloads[k].as_py(), None if other in (None, page) else other, segment, date)
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    (told.select("id", "url", "payload", "stored").mapInArrow(run, "record binary").select(F.col("record").cast("string"))
     .write.option("compression", "gzip").option("maxRecordsPerFile", RECORDS_A_FILE).text(path))


def _id(text: str | None) -> int | None:
    found = RECORD_ID.fullmatch(text or "")
    return int(found[1]) if found else None


def parse(archive: bytes) -> Iterator[tuple]:
    """The records of an archive's bytes, as rows of ``PARSED``."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        version, *lines = archive[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record begins at byte {at}")
        head = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        size = int(head["content-length"])
        segment, total = head.get("warc-segment-number"), head.get("warc-segment-total-length")
        record = head["warc-record-id"]
        yield (_id(record), head["warc-type"], _id(head.get("warc-refers-to")), head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               head.get("warc-segment-origin-id", record), int(segment) if segment else None, int(total) if total else None, archive[end + 4: end + 4 + size])
        at = end + 4 + size + 4


def _unzipped(content: bytes) -> bytes:
    parts = []
    while content:
        stream = zlib.decompressobj(31)
        parts.append(stream.decompress(content))
        content = stream.unused_data
    return b"".join(parts)


def _payload(block: bytes) -> bytes:
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:\s*chunked", head) else body


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``type``, ``refers_to``, ``digest`` (as stated), ``payload`` and ``complete`` of every record, segments put together."""
    files = spark.read.format("binaryFile").load(path).select("content")

    def parsed(segmented: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            schema = pa.schema([("id", pa.int64()), ("type", pa.string()), ("refers_to", pa.int64()), ("digest", pa.string()), ("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])
            for batch in batches:
                for content in batch.column("content"):
                    rows = [r for r in parse(_unzipped(content.as_py())) if (r[5] is not None) == segmented]
                    for at in range(0, len(rows), 1000):
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[at: at + 1000]), schema)], schema=schema)
        return files.mapInArrow(run, PARSED)

    part = F.struct("segment", "type", "refers_to", "digest", "total", "block")
    whole = parsed(False).select("id", F.array(part).alias("parts"))
    joined = parsed(True).groupBy("id", "origin").agg(F.sort_array(F.collect_set(part)).alias("parts")).drop("origin")

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page, parts in zip(batch.column("id").to_pylist(), batch.column("parts")):
                parts = parts.as_py()
                block, first, payload = b"".join(p["block"] for p in parts), parts[0], None
                numbers, total = [p["segment"] for p in parts], parts[-1]["total"]
                if numbers == [None] or numbers == list(range(1, len(parts) + 1)) and total == len(block):
                    try:
                        payload = _payload(block) if first["type"] == "response" else b""
                    except ValueError:
                        pass
                out.append((page, first["type"], first["refers_to"], first["digest"], payload, payload is not None))
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary(), pa.bool_()]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["id", "type", "refers_to", "digest", "payload", "complete"])

    return whole.unionByName(joined).mapInArrow(assemble, "id long, type string, refers_to long, digest string, payload binary, complete boolean")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes ``pages`` as archives with segments of 16 KB, and returns what reading them gives for each page."""
    path = new_folder(spark, "archives")
    write_archives(read(spark, folder, "pages"), path, segment=16 << 10)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            payloads = [p.as_py() for p in b.column("payload")]
            found = [None if p is None else payload_digest(p) for p in payloads]
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), b.column("type"), b.column("refers_to"), b.column("digest"), pa.array([None if p is None else len(p) for p in payloads], pa.int64()), pa.array(found, pa.string())],
                ["id", "type", "refers_to", "stated", "bytes", "found"])

    seen = kept(read_archives(spark, path).mapInArrow(measure, "id long, type string, refers_to long, stated string, bytes long, found string"), "archived")
    stored = seen.where("type = 'response'").select(F.col("id").alias("stored"), F.col("bytes").alias("stored_bytes"), F.col("found").alias("stored_found")).distinct()
    revisit = F.col("type") == "revisit"
    return seen.join(stored, (F.col("refers_to") == F.col("stored")) & (F.col("stated") == F.col("stored_found")), "left").select(
        id_back().alias("page_id"), F.when(revisit, F.col("stored_bytes")).otherwise(F.col("bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("stored_found")).otherwise(F.col("found")).alias("payload_digest"), F.col("type").alias("record_type"), id_back("refers_to").alias("refers_to"))
