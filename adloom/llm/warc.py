"""Web archives (WARC): writing pages, and reading archives record by record.

Each record is a gzip member of its own.  A payload that several pages share is
stored once; the other pages get revisit records that refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.llm.sharing import text_batches

#: Payloads from this size on are stored once.
SHARED_BYTES = 1000
#: Bytes of compressed records in a row handed to the writer, and such rows in a file.
CHUNK_BYTES, FILE_CHUNKS = 4_000_000, 32
_PIECE = 65536
_PAGE = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """One record: its headers by their lower-case names, and its block."""

    headers: dict[str, str]
    block: bytes


class DamagedArchiveError(ValueError):
    """Raised when a member, a length or a digest of an archive doesn't hold."""


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


#: A gzip member without content.  Its last byte is 0, which the text writer adds as the end of a line.
_EMPTY_MEMBER = _member(b"")


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _address(page_id: int | None) -> str:
    return f"<{_PAGE}{'' if page_id is None else page_id}>"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """The record of a page as a gzip member; with ``refers_to`` it revisits that page and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _address(page_id), "WARC-Date": date}
    if url:
        headers["WARC-Target-URI"] = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url)
    if refers_to is not None:
        headers |= {"WARC-Refers-To": _address(refers_to), "WARC-Profile": _PROFILE}
    headers |= {"WARC-Payload-Digest": _sha1(payload), "WARC-Block-Digest": _sha1(block), "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return _member(b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n")


def _fields(lines: list[str]) -> dict[str, str]:
    """Header fields by their lower-case names; a line that starts with a blank goes on with the field before it."""
    fields, name = {}, ""
    for line in lines:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _digest(text: str | None) -> str | None:
    """A labelled SHA-1 in hexadecimal, whether it is written so or in base 32; null for other kinds."""
    kind, _, value = (text or "").partition(":")
    if kind.lower() != "sha1" or len(value) not in (32, 40):
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def read_records(archive: bytes) -> Iterator[Record]:
    """Read an archive from its start to its end, one gzip member at a time.

    A member is inflated piece by piece, its block is framed by Content-Length, and the
    block's digest is checked.  Members without content are passed over.
    """
    view, at = memoryview(archive), 0
    while at < len(view):
        inflate, parts = zlib.decompressobj(31), []
        try:
            while not inflate.eof and at < len(view):
                piece = view[at : at + _PIECE]
                parts.append(inflate.decompress(piece))
                at += len(piece) - len(inflate.unused_data)
        except zlib.error as error:
            raise DamagedArchiveError(f"bad gzip member before byte {at}") from error
        if not inflate.eof:
            raise DamagedArchiveError("the archive ends inside a gzip member")
        data = b"".join(parts)
        if not data:
            continue
        head, _, rest = data.partition(b"\r\n\r\n")
        version, *lines = head.decode("utf-8").split("\r\n")
        headers = _fields(lines)
        length = int(headers.get("content-length", -1))
        block, end = rest[:length], rest[length:]
        if not version.startswith("WARC/") or length < 0 or len(block) != length or end != b"\r\n\r\n":
            raise DamagedArchiveError(f"bad record {headers.get('warc-record-id')}")
        if _digest(headers.get("warc-block-digest")) not in (None, hashlib.sha1(block).hexdigest()):
            raise DamagedArchiveError(f"bad digest of record {headers.get('warc-record-id')}")
        yield Record(headers, block)


def write_archives(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> None:
    """Write a record for each row of ``page_id, url, html`` to gzip archives in a new folder.

    Of equal payloads of ``SHARED_BYTES`` or more, the page with the largest page_id
    is a response and the others revisit it; smaller ones are all responses.  A null
    html is an empty payload; a null url is left out; a page without page_id is a
    response; repeated rows give a record each.  Archives are written by Spark and so can lie in any store it reaches.
    """
    stamp = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    digest = F.when((F.length("payload") >= SHARED_BYTES) & F.col("page_id").isNotNull(), F.struct(F.sha1("payload").alias("sha1"), F.length("payload").alias("n")))
    marked = pages.withColumn("digest", digest)
    shared = marked.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1")
    revisits = marked.select("page_id", "digest").join(shared.select(F.struct("digest").alias("k"), "first"), F.struct("digest") == F.col("k")).where("page_id <> first")
    placed = marked.join(revisits.select("page_id", "digest", "first").distinct(), ["page_id", "digest"], "left").select("page_id", "url", "payload", "first")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        chunk = lambda: pa.RecordBatch.from_arrays([pa.array([b"".join([*held, _EMPTY_MEMBER])[:-1]], pa.binary())], names=["data"])
        for batch in (part for whole in batches for part in text_batches([whole])):
            for row in batch.to_pylist():
                held.append(page_record(row["page_id"], row["url"], row["payload"], row["first"], stamp))
                size += len(held[-1])
                if size >= CHUNK_BYTES:
                    yield chunk()
                    held, size = [], 0
        if held:
            yield chunk()

    data = placed.mapInArrow(records, "data binary").select(F.col("data").cast("string"))
    data.write.option("lineSep", "\x00").option("maxRecordsPerFile", FILE_CHUNKS).text(folder)


def read_page(record: Record) -> dict:
    """The page of a response or revisit record, as ``read_archives`` describes it."""
    headers, payload, http = record.headers, record.block, {}
    if record.block.startswith(b"HTTP/"):
        head, _, payload = record.block.partition(b"\r\n\r\n")
        http = _fields(head.decode("utf-8", "replace").split("\r\n")[1:])
    stated, digest = http.get("content-length", ""), _digest(headers.get("warc-payload-digest"))
    size = int(stated) if stated.isdecimal() else None
    full = headers["warc-type"] == "response"
    if full:
        own = hashlib.sha1(payload).hexdigest()
        # What was sent in pieces or packed may be measured before or after it was put together.
        if not {"transfer-encoding", "content-encoding"} & http.keys() and (size not in (None, len(payload)) or digest not in (None, own)):
            raise DamagedArchiveError(f"bad payload of record {headers.get('warc-record-id')}")
        size, digest = len(payload), own
    number = lambda name: int(x) if (x := headers.get(name, "").strip("<>").removeprefix(_PAGE)).lstrip('-').isdecimal() else None
    return {
        "page_id": number("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "refers_to": number("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if full else None,
        "record_id": headers.get("warc-record-id"),
    }


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All page records of the archives in a folder, written here or by another tool.

    ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload, record_id``:
    size and digest (bare hexadecimal SHA-1) are those of the full payload for revisits
    too, if the archive states them; a revisit has no ``payload``.  ``page_id`` and ``refers_to`` are null where
    records are named in another way than ``write_archives`` does; ``record_id`` is the name as it stands.
    A response whose payload doesn't match its stated digest or length fails the job.  Without ``payloads``
    that column is null throughout.
    """

    columns = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    fields = pa.schema([*columns, ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("record_id", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for record in read_records(archive.as_buffer()):
                    if record.headers.get("warc-type") in ("response", "revisit"):
                        rows.append(read_page(record) if payloads else read_page(record) | {"payload": None})
                        size += len(record.block)
                    if size >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, fields)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, fields)

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, record_id string"
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, schema)
