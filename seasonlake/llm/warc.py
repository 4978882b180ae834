"""Web archives (WARC): write pages with repeats stored once, read archives back even when parts are damaged.

``write`` stores one record per page, each a gzip member of its own. Of pages
with equal payloads, that with the smallest id is a ``response``; the others
are ``revisit`` records that refer to it and hold no payload.

``read`` takes compressed and plain archives. A record whose checks fail
(gzip checksum, version line, length, closing blank lines, payload digest) is
not the end of a file: the reader looks for the next gzip member or version
line that leads to a sound record and goes on there. The bytes in between are
reported as rows with ``damage`` set, so nothing is lost silently. A gzip
member may hold many records, which then all have its offset and length; if it
breaks off, those before the break count by their own checks, as in a plain
archive. A record alone in a broken member is damaged.

Defined cases: a null payload is empty; empty payloads equal each other; a
page without an id is written but never referred to; rows with equal ids and
payloads are all responses; an empty table gives no archive.
"""

from __future__ import annotations

import base64
import hashlib
import logging
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.llm.files import opened, written

log = logging.getLogger(__name__)

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MEMBER = b"\x1f\x8b\x08"
RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
WINDOW = 1 << 20
#: Headers are read in steps of this size.
HEADER_STEP = 1 << 16
#: The content of a larger gzip member is held on disk.
HELD = 64 << 20


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, date: str, payload: bytes, refers_to: int | None) -> bytes:
    """One record; with ``refers_to`` a revisit, which keeps the reply's header but not its payload."""
    reply = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = reply if refers_to is not None else reply + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    header = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + header.encode() + b"\r\n" + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(data) + squeeze.flush()


def write(pages: DataFrame, folder: str, date: str = "2027-01-01T00:00:00Z") -> DataFrame:
    """Write archives of ``pages`` (page_id, url, html) under ``folder``; one row per file with its number of records."""
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1(F.encode("html", "utf-8")))
    repeated = (
        rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    )
    marked = rows.join(repeated, "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    )

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, n = f"pages-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with written(f"{folder}/{name}") as out:
            for batch in batches:
                for page_id, url, html, first in zip(*batch.columns):
                    out.write(member(record(page_id.as_py(), url.as_py(), date, html.as_py().encode(), first.as_py())))
                    n += 1
        yield pa.RecordBatch.from_pydict({"file": [name], "n": [n]})

    marked.mapInArrow(archive, "file string, n long").write.parquet(f"{folder}/_written")
    return pages.sparkSession.read.schema("file string, n long").parquet(f"{folder}/_written")


class Found(NamedTuple):
    """A sound record, or with ``damage`` a range of bytes that holds none."""

    offset: int
    length: int
    damage: str | None = None
    fields: dict[str, str] = {}
    block: bytes = b""


class Damage(Exception):
    pass


def _inflated(file, at: int) -> tuple[SpooledTemporaryFile, int, str | None]:
    """The content of the gzip member at an offset, where the member ends, and what broke it off, if anything."""
    grow, here, broken = zlib.decompressobj(31), at, None
    content = SpooledTemporaryFile(max_size=HELD)
    file.seek(at)
    while not grow.eof and not broken:
        before = grow.copy() if here > at else zlib.decompressobj(31)
        chunk = file.read(WINDOW)
        here += len(chunk)
        try:
            content.write(grow.decompress(chunk))
        except zlib.error as error:
            broken = f"gzip member: {error}"
            try:  # small steps give what comes before the error
                for i in range(0, len(chunk), 256):
                    content.write(before.decompress(chunk[i : i + 256]))
            except zlib.error:
                pass
        if not chunk:
            broken = "the last gzip member is cut short"
    return content, here - len(grow.unused_data), broken


def _parsed(head: bytes) -> dict[str, str]:
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not re.fullmatch(r"WARC/1\.[01]", version):
        raise Damage("no version line")
    fields = dict(line.split(":", 1) for line in lines if ":" in line)
    fields = {k.strip().lower(): v.strip() for k, v in fields.items()}
    if not fields.get("content-length", "").isascii() or not fields.get("content-length", "").isdigit():
        raise Damage("no usable length")
    return fields


def _checked(fields: dict[str, str], block: bytes, closing: bytes) -> bytes:
    if len(block) < int(fields["content-length"]) or closing != b"\r\n\r\n":
        raise Damage("the record doesn't end where its length says")
    digest = fields.get("warc-payload-digest", "")
    if fields.get("warc-type") == "response" and digest.startswith("sha1:") and payload_digest(payload_of(fields, block)) != digest[5:]:
        raise Damage("the payload doesn't match its digest")
    return block


def payload_of(fields: dict[str, str], block: bytes) -> bytes:
    return block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block


def _member_at(file, at: int) -> tuple[int, Iterable[Found], str | None]:
    """Where the gzip member at an offset ends, its records, and what broke it off; or Damage if it has no sound record."""
    content, end, broken = _inflated(file, at)
    size = content.tell()
    try:
        content.seek(0)
        first = _record_at(content, 0, size)
        if first.length == size and not broken:
            return end, [first._replace(offset=at, length=end - at)], None
        reason = broken
    except Damage as damage:
        reason = broken or str(damage)
    sound = (found for found in salvage(content, size) if not found.damage)
    if len(list(islice(sound, 2))) < (2 if broken else 1):
        raise Damage(reason)

    def inside() -> Iterator[Found]:
        for found in salvage(content, size):
            if not found.damage:
                yield found._replace(offset=at, length=end - at)
            elif not broken:
                yield Found(at, end - at, f"{found.damage} ({found.length} bytes from {found.offset} of the member's content)")

    return end, inside(), broken


def _record_at(file, at: int, size: int) -> Found:
    """The plain record at an offset, or Damage."""
    file.seek(at)
    data = file.read(HEADER_STEP)
    if not RECORD_START.match(data):
        raise Damage("no version line")
    head, mark, _ = data.partition(b"\r\n\r\n")
    if not mark:
        longer = bytearray(data)
        while not mark and (more := file.read(HEADER_STEP)):
            longer += more
            if (ends := longer.find(b"\r\n\r\n", len(longer) - len(more) - 3)) >= 0:
                head, mark = bytes(longer[:ends]), b"\r\n\r\n"
    fields = _parsed(head)
    n, begin = int(fields["content-length"]), at + len(head) + 4
    if not mark or begin + n + 4 > size:
        raise Damage("the last record is cut short")
    file.seek(begin)
    return Found(at, begin + n + 4 - at, None, fields, _checked(fields, file.read(n), file.read(4)))


def _next_start(file, at: int, size: int) -> int:
    """The next offset where a record may begin."""
    while at < size:
        file.seek(at)
        if start := RECORD_START.search(window := file.read(WINDOW)):
            return at + start.start()
        if len(window) < WINDOW:
            break
        at += WINDOW - 9
    return size


def salvage(file, size: int) -> Iterator[Found]:
    """Every sound record of an archive and every range of bytes between them, in order."""
    at = 0
    bad_from, reason = None, ""
    while at < size:
        file.seek(at)
        try:
            if file.read(3) == MEMBER:
                end, records, broken = _member_at(file, at)
            else:
                found = _record_at(file, at, size)
                end, records, broken = at + found.length, [found], None
        except Damage as damage:
            if bad_from is None:
                bad_from, reason = at, str(damage)
            at = _next_start(file, at + 1, size)
            continue
        if bad_from is not None:
            yield Found(bad_from, at - bad_from, reason)
            bad_from = None
        yield from records
        if broken:
            bad_from, reason = at, broken
            at = _next_start(file, at + 1, size)
        else:
            at = end
    if bad_from is not None:
        yield Found(bad_from, size - bad_from, reason)


FIELDS = {
    "file": "string", "offset": "long", "length": "long", "damage": "string", "page_id": "long", "url": "string", "record_type": "string",
    "refers_to": "long", "payload_bytes": "long", "payload_digest": "string", "payload": "binary",
}


def _page(text: str | None) -> int | None:
    number = re.fullmatch(r"<urn:page:(-?\d+)>", text or "")
    return int(number[1]) if number else None


def described(name: str, found: Found, with_payload: bool) -> tuple:
    """A row for a record or a damaged range. A revisit's size and digest are those of the payload it stands for."""
    if found.damage:
        return name, found.offset, found.length, found.damage, *[None] * 7
    kind, payload = found.fields.get("warc-type"), payload_of(found.fields, found.block)
    if kind == "revisit":
        stated = re.search(rb"(?im)^content-length: *(\d+)", found.block)
        size, digest = int(stated[1]) if stated else None, found.fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size, digest = len(payload), payload_digest(payload)
    ids = _page(found.fields.get("warc-record-id")), found.fields.get("warc-target-uri"), kind, _page(found.fields.get("warc-refers-to"))
    return name, found.offset, found.length, None, *ids, size, digest, payload if with_payload else None


def read(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives in ``folder``, and one with ``damage`` set per range of unreadable bytes."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with opened(path) as file:
                    rows, held = [], 0
                    for found in salvage(file, size):
                        if found.damage:
                            log.warning("%s: %d bytes from %d skipped: %s", path, found.length, found.offset, found.damage)
                        rows.append(described(path.rpartition("/")[2], found, with_payload))
                        held += len(found.block) if with_payload else 100
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist([dict(zip(FIELDS, r)) for r in rows], arrow)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist([dict(zip(FIELDS, r)) for r in rows], arrow)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    arrow = pa.schema([(name, kinds[kind]) for name, kind in FIELDS.items()])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(folder).select("path", "length")
    return files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(records, ", ".join(f"{name} {kind}" for name, kind in FIELDS.items()))
