"""Writing web archives, and reading them back past damage.

Pages become WARC records, each compressed on its own.  A page whose payload
equals that of another is written as a revisit of it, without the payload.

The reader checks each record's compression, version line, length and payload
digest.  Where a check fails, it searches for the next place that starts a
valid record, goes on from there, and reports the bytes between as quarantined.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitwise.llm.storage import stored, working_folder

#: Payloads of at least this many bytes are stored once and revisited.
REVISIT_BYTES = 1000
#: An archive is closed once it has this many bytes.
ARCHIVE_BYTES = 64 << 20
_CHUNK = 1 << 18
_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS_SCHEMA = (
    "archive string, position bigint, length bigint, error string, type string, record_id string, uri string, "
    "refers_to string, payload_digest string, payload_bytes bigint, payload binary"
)


def record(page_id: str, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One compressed record holding an HTTP response; a revisit keeps the response's headers only.

    ``digest`` is the payload's SHA-1 in hexadecimal, written in base 32 as is usual in archives.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {''.join(url.split())}", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def with_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html") -> DataFrame:
    """``(id, url, payload, digest, refers_to)``: pages with equal large payloads refer to that with the largest id."""
    read = pages.select(F.col(id_col).alias("id"), "url", F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary").alias("payload"))
    hashed = read.withColumn("digest", F.sha1("payload"))
    large = hashed.where(F.octet_length("payload") >= REVISIT_BYTES).select("id", "digest")
    latest = large.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.join(latest, "digest").where("id < refers_to").distinct()
    return hashed.join(revisits, ["id", "digest"], "left").select("id", "url", "payload", "digest", "refers_to")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the output of :func:`with_revisits` as archives in a shared folder; returns the table of their paths.

    A task that is run again writes new files, and only files of tasks that
    ended well are listed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name = out = None
        size, written = 0, []
        for batch in batches:
            for page_id, url, payload, digest, refers_to in zip(*batch.columns):
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                data = record(page_id.as_py(), url.as_py() or "", payload.as_py(), digest.as_py(), refers_to.as_py())
                out.write(data)
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    written.append(name)
                    out = None
        if out is not None:
            out.close()
            written.append(name)
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n in written], pa.string())], ["archive"])

    texts = pages.select(F.col("id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"))
    return stored(texts.mapInArrow(run, "archive string"), "archives")


@dataclass
class Found:
    """A record, or with ``error`` a gap, at ``position`` of an archive."""

    position: int
    length: int
    error: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    payload_bytes: int = 0
    digest: str | None = None


class Damaged(Exception):
    """The bytes at hand are no valid record."""


def _parse(data: bytes, at: int = 0) -> tuple[Found, int]:
    """The record at ``at`` of uncompressed bytes, and where the next one starts."""
    if not data.startswith(_VERSION, at):
        raise Damaged("no version line")
    top = data.find(b"\r\n\r\n", at)
    if top < 0:
        raise Damaged("headers without end")
    lines = data[at:top].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, colon, v in (line.partition(":") for line in lines) if colon}
    if not headers.get("content-length", "").isdecimal():
        raise Damaged("no length")
    end = top + 4 + int(headers["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("wrong length")
    found, body = Found(at, end + 4 - at, headers=headers), data[top + 4:end]
    if headers.get("content-type", "").startswith("application/http"):
        http, _, found.payload = body.partition(b"\r\n\r\n")
        sizes = [line.split(b":")[1].strip() for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:")]
    else:
        found.payload, sizes = body, []
    found.digest, found.payload_bytes = hashlib.sha1(found.payload).hexdigest(), len(found.payload)
    algorithm, _, stated = headers.get("warc-payload-digest", "").partition(":")
    if algorithm.lower() == "sha1" and stated:
        try:
            stated = stated.lower() if len(stated) == 40 else base64.b32decode(stated.upper()).hex()
        except ValueError:
            raise Damaged("unreadable digest") from None
        if headers.get("warc-type") == "revisit":
            found.digest = stated
            found.payload_bytes = int(sizes[0]) if sizes and sizes[0].isdigit() else 0
        elif stated != found.digest:
            raise Damaged("wrong digest")
    return found, end + 4


def _search(file: pa.NativeFile, start: int, size: int, sign: bytes) -> int:
    """Where ``sign`` next occurs from ``start`` on, or the file's end."""
    while start < size:
        at = file.read_at(min(_CHUNK + len(sign) - 1, size - start), start).find(sign)
        if at >= 0:
            return start + at
        start += _CHUNK
    return size


def _member(file: pa.NativeFile, at: int, size: int) -> tuple[bytes, int]:
    """The contents of the compressed member at ``at``, and where it ends."""
    opener, parts, position = zlib.decompressobj(31), [], at
    try:
        while not opener.eof:
            if position >= size:
                raise Damaged("truncated member")
            chunk = file.read_at(min(_CHUNK, size - position), position)
            position += len(chunk)
            parts.append(opener.decompress(chunk))
            if len(parts) == 1 and len(parts[0]) >= len(_VERSION) and not parts[0].startswith(_VERSION):
                raise Damaged("no version line")
    except zlib.error:
        raise Damaged("corrupt member") from None
    return b"".join(parts), position - len(opener.unused_data)


def _inside(data: bytes) -> list[Found]:
    """The records in a member's contents, with gaps for what is damaged between them; without any record it is all damaged."""
    found, at = [], 0
    while at < len(data):
        try:
            one, end = _parse(data, at)
        except Damaged as damage:
            end = data.find(_VERSION, at + 1)
            end = len(data) if end < 0 else end
            if not (found and found[-1].error):
                found.append(Found(at, 0, str(damage)))
        else:
            found.append(one)
        at = end
    if found and all(one.error for one in found):
        raise Damaged(found[0].error)
    return found


def _plain(file: pa.NativeFile, at: int, size: int) -> tuple[Found, int]:
    """The uncompressed record at ``at``; as much is read as its length asks for."""
    want = _CHUNK
    while True:
        data = file.read_at(min(want, size - at), at)
        try:
            found, end = _parse(data)
            return found, at + end
        except Damaged:
            top = data.find(b"\r\n\r\n")
            length = [v for k, _, v in (x.partition(b":") for x in data[:max(top, 0)].lower().split(b"\r\n")) if k.strip() == b"content-length"]
            need = top + 8 + int(length[0]) if top >= 0 and length and length[0].strip().isdigit() else 0
            if need <= len(data) or at + need > size:
                raise
            want = need


def read_archive(file: pa.NativeFile) -> Iterator[Found]:
    """All records of an archive and the gaps between them, in order.

    Compressed archives hold one member per record, as is the rule; a member
    with several is read as well, and its records and gaps then all have the
    member's place.  An empty archive holds nothing.
    """
    size, at, gap, reason = file.size(), 0, None, ""
    while at < size:
        sign = file.read_at(min(len(_VERSION), size - at), at)
        try:
            if sign.startswith(_MEMBER):
                data, end = _member(file, at, size)
                found = _inside(data)
                for one in found:
                    one.position, one.length = at, end - at
            elif sign == _VERSION:
                one, end = _plain(file, at, size)
                one.position, found = at, [one]
            else:
                raise Damaged("no record")
        except Damaged as damage:
            if gap is None:
                gap, reason = at, str(damage)
            at = min(_search(file, at + 1, size, _MEMBER), _search(file, at + 1, size, _VERSION))
            continue
        if gap is not None:
            yield Found(gap, at - gap, reason)
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield Found(gap, size - gap, reason)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Records and quarantined gaps of all archives whose paths the column ``archive`` lists.

    A gap has an ``error`` and no other columns beside its place.  Each archive
    is read by one task, record by record.
    """
    names = [part.split()[0] for part in RECORDS_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for archive in batch.column(0).to_pylist():
                system, path = fs.FileSystem.from_uri(archive)
                rows, size = [], 0
                with system.open_input_file(path) as file:
                    for x in read_archive(file):
                        if x.error:
                            rows.append((archive, x.position, x.length, x.error, *[None] * 7))
                        else:
                            h = x.headers
                            rows.append((
                                archive, x.position, x.length, None, h.get("warc-type"), h.get("warc-record-id"), h.get("warc-target-uri"),
                                h.get("warc-refers-to"), x.digest, x.payload_bytes, x.payload if payloads else None,
                            ))
                            size += len(x.payload) if payloads else 100
                        if size >= 8 << 20:
                            yield packed(rows)
                            rows, size = [], 0
                if rows:
                    yield packed(rows)

    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(run, RECORDS_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, and list the records as read back from the archives."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = write_archives(with_revisits(pages), working_folder(spark, "warc"))
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(.*)>$", 1).cast(pages.schema["page_id"].dataType)
    return read_archives(archives, payloads=False).where("error is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), number("refers_to").alias("refers_to")
    )
