"""Write web pages as WARC archives, and read archives back even when parts of them are damaged.

Every record is written as a gzip member of its own, so damage never spreads to the
next record. Other archives may pack many records into one member; those before and
after the damage are then recovered as far as it can be unpacked. The reader checks each member, record header, length and payload digest.
Where a check fails it searches for the next valid member or version line, goes
on from there, and reports the skipped bytes as a quarantined gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import configure, scratch_path
from courtside.sources.tables import read_table

MEMBER, VERSION, BREAK = b"\x1f\x8b\x08", b"WARC/1.", b"\r\n\r\n"
# An empty gzip member. The text writer puts a separator after every row; this one is
# a valid part of a multi-member gzip file and holds no data.
SEPARATOR = gzip.compress(b"", mtime=0)
RECORDS_PER_ARCHIVE = 5000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 16

RECORD_SCHEMA = (
    "archive string, offset long, length long, problem string, record_type string, page_id long, url string, "
    "payload_bytes long, payload_digest string, refers_to long, payload binary"
)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}')}>"


def _record(page_id: int | None, url: str | None, payload: bytes, revisit: bool, refers_to: int | None, date: str) -> bytes:
    """One record: the HTTP response with its payload, or only its header for a revisit."""
    digest = _digest(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-Id": page_id,
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_id(refers_to, digest), "Refers-To-Page-Id": refers_to}
    else:
        block += payload
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + BREAK


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str | None = None) -> None:
    """Write ``pages(page_id, url, html)`` as gzipped WARC archives under ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest ``page_id`` is stored as a response and the others as revisits of it.
    Rows that repeat both its id and its payload are responses as well. A null
    ``html`` is an empty payload; a null id comes after all others.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("digest", F.when(F.length("payload") >= least_bytes, F.sha1("payload")))
    repeated = pages.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1 and digest is not null")
    planned = pages.join(repeated.drop("n"), "digest", "left").select(
        "page_id", "url", "payload", "first_id", F.expr("first_id is not null and not (first_id <=> page_id)").alias("revisit")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            members = [gzip.compress(_record(i, url, body, again, first, date), mtime=0) for i, url, body, first, again in rows]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])

    planned.mapInArrow(run, "value binary").select(F.col("value").cast("string")).write.option("encoding", "ISO-8859-1").option(
        "lineSep", SEPARATOR.decode("latin-1")
    ).option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)


class Damaged(ValueError):
    """A member or record that fails a check."""


def _member(data: memoryview, at: int) -> tuple[bytes, int, str | None]:
    """What can be unpacked of the gzip member at ``at``, the position after it, and the check that it fails, if any."""
    unpack, parts, begin = zlib.decompressobj(31), [], at
    while not unpack.eof:
        if at >= len(data):
            return b"".join(parts), at, "truncated member"
        try:
            parts.append(unpack.decompress(data[at : at + _READ_BYTES]))
        except zlib.error:  # the failed call gave nothing, so its bytes are unpacked again one by one
            unpack = zlib.decompressobj(31)
            parts = [unpack.decompress(data[k : min(k + _READ_BYTES, at)]) for k in range(begin, at, _READ_BYTES)]
            try:
                while True:
                    parts.append(unpack.decompress(data[at : at + 1]))
                    at += 1
            except zlib.error:
                return b"".join(parts), at, "damaged member"
        at = min(at + _READ_BYTES, len(data))
    return b"".join(parts), at - len(unpack.unused_data), None


def _intact(content: bytes) -> tuple[list[dict], str | None]:
    """The intact records of an unpacked member, and the first failed check between them."""
    found, at, problem = [], 0, None
    while 0 <= at < len(content):
        try:
            record, at = _parsed(content, at)
            found.append(record)
        except Damaged as e:
            problem = problem or str(e)
            at = content.find(VERSION, at + 1)
    return found, problem


def _parsed(data: bytes | memoryview, at: int) -> tuple[dict, int]:
    """The record whose version line is at ``at``, and the position after it."""
    view = memoryview(data)
    size = 1 << 12
    while (head := bytes(view[at : at + size])).find(BREAK) < 0:
        if at + size >= len(view):
            raise Damaged("record header without end")
        size *= 4
    head = head[: head.find(BREAK)]
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    if not lines[0].startswith("WARC/1.") or not fields.get("content-length", "").isdigit():
        raise Damaged("damaged record header")
    start = at + len(head) + len(BREAK)
    end = start + int(fields["content-length"])
    if bytes(view[end : end + len(BREAK)]) != BREAK:
        raise Damaged("wrong record length")
    block = bytes(view[start:end])
    http, _, payload = block.partition(BREAK) if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response" and digest and digest != _digest(payload):
        raise Damaged("wrong payload digest")
    full = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http) if kind == "revisit" else None
    number = lambda name: int(fields[name]) if re.fullmatch(r"-?\d+", fields.get(name, "")) else None
    return {
        "record_type": kind,
        "page_id": number("page-id"),
        "url": fields.get("warc-target-uri"),
        "payload_bytes": int(full[1]) if full else len(payload),
        "payload_digest": digest or _digest(payload),
        "refers_to": number("refers-to-page-id"),
        "payload": None if kind == "revisit" else payload,
    }, end + len(BREAK)


def salvage(content: bytes) -> Iterator[dict]:
    """Every intact record of an archive, and the byte gaps between them that hold none.

    ``offset`` and ``length`` are in the archive's own bytes; records that share a gzip
    member have those of the member. A gap has a ``problem``, the first failed check in
    it, and no other fields. A damaged member is a gap even if some of its records are intact.
    """
    data, at, gap, problem = memoryview(content), 0, None, None
    unpacked = 0  # no version line is looked for in the packed bytes of records that were already found
    while at < len(data):
        try:
            if data[at : at + 3] == MEMBER:
                inner, end, failed = _member(data, at)
                found, inside = _intact(inner)
                if failed or inside:
                    for record in found:
                        yield {"offset": at, "length": end - at} | record
                    if found:
                        unpacked = end
                    if failed is None and found:  # the member's own bounds are sound
                        if gap is not None:
                            yield {"offset": gap, "length": at - gap, "problem": problem}
                            gap = None
                        yield {"offset": at, "length": end - at, "problem": inside}
                        at = end
                        continue
                    raise Damaged(failed or inside)
            elif data[at : at + 7] == VERSION:
                record, end = _parsed(data, at)
                found = [record]
            else:
                raise Damaged("neither a member nor a version line")
        except Damaged as e:
            if gap is None:
                gap, problem = at, str(e)
            ahead = [k for k in (content.find(MEMBER, at + 1), content.find(VERSION, max(at + 1, unpacked))) if k >= 0]
            at = min(ahead, default=len(data))
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        for record in found:
            yield {"offset": at, "length": end - at} | record
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and quarantined gaps (rows with a ``problem``) of all archives under ``path``, gzipped or plain.

    ``payloads=False`` leaves ``payload`` null once it has been checked.
    """
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([(n, pa.binary() if n == "payload" else pa.int64() if n in longs else pa.string()) for n in names])
            for archive, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    row["archive"] = archive.as_py()
                    size += len(row.get("payload") or b"")
                    if not payloads:
                        row["payload"] = None
                    rows.append(row)
                    if size > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    longs = {f.split()[0] for f in RECORD_SCHEMA.split(", ") if f.endswith(" long")}
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all stored web pages, read the archives back and list what each page's record holds."""
    configure(spark)
    path = scratch_path(spark, "warc")
    write_archives(read_table(spark, root, "pages"), path)
    return read_archives(spark, path, payloads=False).filter("problem is null").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
