"""Web pages as WARC archives: written by many tasks, read back record by record.

Every record is a gzip member of its own, so a reader can stop or start at any
record. A payload that several pages share is stored once; the other pages get
revisit records that name the page holding it. Archives are read in sequence:
members are inflated piece by piece, records framed by their content length,
and both digests checked.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql import types as T

from hopvault.lake import materialize
from hopvault.llm.textbytes import as_batch

CHUNK = 1 << 18
END = b"\r\n\r\n"
RECORD_URN = "urn:record:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "path string, n_records long, n_bytes long"
RECORDS = (
    "path string, offset long, record_type string, record_id string, target_uri string, written_at string, "
    "payload_bytes long, payload_digest string, refers_to string, payload binary"
)


class ArchiveError(ValueError):
    """An archive is cut off, badly framed, or differs from its digests."""


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store behind a folder or file name, and the name inside it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_urn(key: str | None) -> str:
    """The URI of a row's record; rows without an id get a random one."""
    return f"<{uuid.uuid4().urn}>" if key is None else f"<{RECORD_URN}{quote(key, safe='')}>"


def row_id(urn: Column) -> Column:
    """The id (as text) that ``record_urn`` was given; null for other URIs."""
    return F.when(urn.startswith(RECORD_URN), F.url_decode(F.substr(urn, F.lit(len(RECORD_URN) + 1))))


def member(fields: dict[str, str | None], block: bytes) -> bytes:
    """A record as one gzip member."""
    fields = fields | {"WARC-Block-Digest": f"sha1:{base32_sha1(block)}", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + END, mtime=0)


def page_member(key: str | None, url: str | None, payload: bytes, first: str | None, written_at: str) -> bytes:
    """The record of a page: a response, or a revisit if ``first`` names the page that holds the payload."""
    response = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": record_urn(key),
        "WARC-Date": written_at,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url else None,
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "WARC-Profile": None if first is None else SAME_PAYLOAD,
        "WARC-Refers-To": None if first is None else record_urn(first),
        "Content-Type": "application/http; msgtype=response",
    }
    return member(fields, response + payload if first is None else response)


def copies_of_earlier(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``key``, ``digest`` and ``first`` of pages whose payload a smaller id has too.

    Only ids and digests are compared, and copies are folded before they are
    shuffled; a payload that very many pages share is one row on the joined side.
    """
    narrow = materialize(pages.where((F.octet_length("payload") >= least_bytes) & F.col("key").isNotNull()).select("key", "digest"))
    shared = narrow.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last").drop("last")
    return narrow.join(shared, "digest").where("key > first").distinct()


def write_archives(
    pages: DataFrame,
    folder: str,
    least_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per page below ``folder``; return the list of archives.

    Of the pages with one payload of at least ``least_bytes`` bytes, that with
    the smallest id is stored as a response and the others as revisits of it. A
    null payload is empty, a null address left out. Rows without an id are always
    responses; so are all rows that repeat the smallest id. An archive is closed
    once it holds ``archive_bytes``. A task that is repeated writes new files, and
    only those of tasks that finished are listed, so no page is lost or doubled.
    An empty table gives no archives. A payload is held in memory whole.
    """
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).alias("key"), F.col(url_column).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    joined = rows.join(copies_of_earlier(rows, least_bytes), ["key", "digest"], "left").select(
        F.col("key").cast("string"), "url", "payload", F.col("first").cast("string")
    )
    written_at = f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    target = to_arrow_schema(T.StructType.fromDDL(ARCHIVES))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(f"{folder}/records")
        store.create_dir(root, recursive=True)
        done, file = [], None
        for batch in batches:
            for row in range(batch.num_rows):
                if file is None:
                    name, n_records = f"{uuid.uuid4().hex}.warc.gz", 0
                    file = store.open_output_stream(f"{root}/{name}", compression=None)
                    info = {"WARC-Type": "warcinfo", "WARC-Record-ID": record_urn(None), "WARC-Date": written_at, "WARC-Filename": name, "Content-Type": "application/warc-fields"}
                    file.write(member(info, b"format: WARC File Format 1.1\r\n"))
                key, url, data, first = (column[row].as_py() for column in batch.columns)
                file.write(page_member(key, url, data, first, written_at))
                n_records += 1
                if file.tell() >= archive_bytes:
                    done.append((f"{folder}/records/{name}", n_records, file.tell()))
                    file = file.close()
        if file is not None:
            done.append((f"{folder}/records/{name}", n_records, file.tell()))
            file.close()
        if done:
            yield as_batch(done, target)

    joined.mapInArrow(write, ARCHIVES).write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.schema(ARCHIVES).parquet(f"{folder}/archives")


class Member:
    """The inflated bytes of one gzip member, taken from a stream as needed."""

    def __init__(self, stream: BinaryIO, packed: bytes) -> None:
        self.stream, self.packed, self.n_packed = stream, packed, len(packed)
        self.inflater, self.ready = zlib.decompressobj(wbits=31), bytearray()

    def inflate(self) -> bool:
        """Make more bytes ready; false at the end of the member."""
        while not self.inflater.eof:
            data = self.inflater.decompress(self.packed, CHUNK)
            self.packed = self.inflater.unused_data if self.inflater.eof else self.inflater.unconsumed_tail
            if data:
                self.ready += data
                return True
            if not self.inflater.eof and not self.packed:
                self.packed = self.stream.read(CHUNK)
                self.n_packed += len(self.packed)
                if not self.packed:
                    raise ArchiveError("the archive ends inside a record")
        return False

    def take(self, n_bytes: int) -> bytes:
        while len(self.ready) < n_bytes:
            if not self.inflate():
                raise ArchiveError("a record is shorter than its content length")
        data = bytes(self.ready[:n_bytes])
        del self.ready[:n_bytes]
        return data

    def take_head(self) -> bytes:
        """Everything up to the first empty line, which is dropped."""
        searched = 0
        while (end := self.ready.find(END, searched)) < 0:
            searched = max(0, len(self.ready) - len(END) + 1)
            if not self.inflate():
                raise ArchiveError("a record has no end of its header")
        return self.take(end + len(END))[: -len(END)]


def header_fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def checked(data: bytes, digest: str | None) -> str:
    """The digest of ``data``, which must be the one stated, if that is a SHA-1."""
    found = base32_sha1(data)
    if digest and digest.lower().startswith("sha1:") and digest[5:].upper() != found:
        raise ArchiveError(f"digest {found} instead of {digest}")
    return found


def read_records(stream: BinaryIO) -> Iterator[tuple]:
    """The records of an archive in order: all columns of ``RECORDS`` but the path.

    The payload of a response is what follows the HTTP header. A revisit stores
    none: its length and digest are those stated for the payload it refers to.
    """
    packed, at = stream.read(CHUNK), 0
    while packed:
        part = Member(stream, packed)
        start, _, lines = part.take_head().partition(b"\r\n")
        if not start.startswith(b"WARC/"):
            raise ArchiveError(f"no record starts at byte {at}")
        fields = header_fields(lines)
        block = part.take(int(fields["content-length"]))
        if part.take(len(END)) != END or part.inflate():
            raise ArchiveError(f"the record at byte {at} is longer than its content length")
        checked(block, fields.get("warc-block-digest"))
        kind, payload, n_bytes, digest = fields.get("warc-type"), block, len(block), fields.get("warc-payload-digest")
        if fields.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(END)
            stated = header_fields(head).get("content-length")
            n_bytes = (int(stated) if stated else None) if kind == "revisit" else len(payload)
        digest = (digest or "").partition(":")[2] or None if kind == "revisit" else checked(payload, digest)
        names = (fields.get(name, "").strip("<>") or None for name in ("warc-record-id", "warc-target-uri", "warc-date"))
        refers_to = fields.get("warc-refers-to", "").strip("<>") or None
        yield at, kind, *names, n_bytes, digest, refers_to, None if kind == "revisit" else payload
        at += part.n_packed - len(part.packed)
        packed = part.packed or stream.read(CHUNK)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the archives named in the column ``path``.

    Each archive is read by one task, from its start to its end; without
    ``payloads`` they are checked but not returned. A damaged archive fails the
    job, and the error names it.
    """
    target = to_arrow_schema(T.StructType.fromDDL(RECORDS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = file_system(path)
                rows, n_bytes = [], 0
                with store.open_input_stream(name, compression=None) as stream:
                    try:
                        for *row, payload in read_records(stream):
                            rows.append((path, *row, payload if payloads else None))
                            n_bytes += len(payload or b"") if payloads else 0
                            if len(rows) == 5000 or n_bytes > 16 * CHUNK:
                                yield as_batch(rows, target)
                                rows, n_bytes = [], 0
                    except (ArchiveError, KeyError, ValueError, zlib.error) as error:
                        raise ArchiveError(f"{path}: {error}") from error
                if rows:
                    yield as_batch(rows, target)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(read, RECORDS)
