"""Web archives (WARC 1.1): pages written as records that are compressed one by one, and a reader that streams them.

Pages whose content another page already has become ``revisit`` records, which name that page instead of
repeating it.  Archives lie in any folder that pyarrow can open by its URI, such as a
shared mount, HDFS or an object store.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmart.llm.tables import stored
from logmart.session import work_folder

PIECE = 1 << 16
FILE_BYTES = 256 << 20
LEAST_REPEATED_BYTES = 100
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("file string, offset long, type string, record_id string, refers_to string, uri string, payload_bytes long, "
           "payload_digest string, intact boolean, payload binary")


def _fields(fields: dict[str, str | int | None]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None).encode() + b"\r\n"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as a record in a gzip member of its own; with ``refers_to`` it holds only the page's headers."""
    digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
    block = b"HTTP/1.1 200 OK\r\n" + _fields({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    if refers_to is None:
        block += payload
    head = _fields({
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "WARC-Date": date,
        # White space and control characters could end the header.
        "WARC-Target-URI": None if url is None else quote(url, safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block)})
    return gzip.compress(b"WARC/1.1\r\n" + head + block + b"\r\n\r\n", mtime=0)


def _written(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write a task's pages to archives of its own and name them; a repeated attempt writes others."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, place = fs.FileSystem.from_uri(folder)
        system.create_dir(place, recursive=True)
        context, made, out = TaskContext.get(), [], None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    name = f"pages-{context.partitionId():06}-{context.taskAttemptId()}-{len(made):04}.warc.gz"
                    out = system.open_output_stream(f"{place}/{name}", compression=None)
                    made.append(f"{folder}/{name}")
                out.write(record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date))
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(made, pa.string())], ["file"])

    return work


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` as archives under ``folder`` and return their names (``file``).

    Of pages with equal content of at least 100 bytes, the one with the smallest
    page_id is written whole and the others refer to it.  Null content counts as
    empty.  Rows that repeat that smallest page_id are written whole too, and so are equal
    pages that all lack a page_id.  Other columns are ignored.  Only files that the result names
    belong to the archive: a lost task leaves incomplete ones behind.
    """
    content = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha2(content, 256).alias("digest"), F.octet_length(content).alias("size"))
    repeated = stored(pages.where(F.col("size") >= LEAST_REPEATED_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1"), "repeated_pages")
    other = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(pages.join(repeated, "digest", "left").select("page_id", "url", "html", other.alias("refers_to")).mapInArrow(
        _written(folder, date), "file string"), "archive_files")


class Members:
    """The gzip members of a stream, decompressed a piece at a time."""

    def __init__(self, stream: BinaryIO):
        self._stream, self._rest, self._taken = stream, b"", 0
        self._inflate = zlib.decompressobj(31)

    @property
    def place(self) -> int:
        """Compressed bytes before what comes next."""
        return self._taken - len(self._rest)

    def _more(self) -> bytes:
        if not self._rest:
            self._rest = self._stream.read(PIECE)
            self._taken += len(self._rest)
        return self._rest

    def next(self) -> bool:
        """Go to the next member; false at the end of the stream."""
        self._inflate = zlib.decompressobj(31)
        return bool(self._more())

    def read(self) -> bytes:
        """Some more bytes of this member, none at its end."""
        while not self._inflate.eof:
            data = self._more()
            piece = self._inflate.decompress(data, PIECE)
            self._rest = self._inflate.unconsumed_tail or self._inflate.unused_data
            if piece:
                return piece
            if not data and not self._inflate.eof:
                raise EOFError("the archive ends inside a record")
        return b""


def _until_blank_line(held: bytes, read: Callable[[], bytes]) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name, and the bytes read beyond them."""
    while b"\r\n\r\n" not in held:
        piece = read()
        if not piece:
            raise ValueError("a header has no end")
        held += piece
    head, rest = held.split(b"\r\n\r\n", 1)
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}, rest


class Digest:
    """Checks content against a digest such as ``sha256:0a1b...`` or, in base 32, ``sha1:ABC...``."""

    def __init__(self, expected: str | None):
        kind, _, value = (expected or "sha256:").partition(":")
        self._sum = hashlib.new(kind.replace("-", "").lower())
        in_hex = len(value) == 2 * self._sum.digest_size
        self.expected = value.lower() if in_hex or not value else base64.b32decode(value).hex()
        self.update = self._sum.update

    def agrees(self) -> bool:
        return self.expected in ("", self._sum.hexdigest())

    def value(self) -> str:
        return self._sum.hexdigest()


def read_records(stream: BinaryIO, keep_payload: bool = True) -> Iterator[dict[str, object]]:
    """The records of one archive in order, each framed by its stated length and checked against its digests.

    Without ``keep_payload`` only pieces of a record are in memory at any time.  A record whose length or digests
    do not agree is returned with ``intact`` false; a file that is cut short or
    damaged in its compression raises an error.
    """
    members = Members(stream)
    while True:
        offset = members.place
        if not members.next():
            return
        head, rest = _until_blank_line(b"", members.read)
        left = int(head["content-length"])
        whole, payload = Digest(head.get("warc-block-digest")), Digest(head.get("warc-payload-digest"))

        def block() -> bytes:
            """Some more bytes of the record's block, none at its end."""
            nonlocal rest, left
            held = (rest or members.read()) if left else rest
            piece, rest = held[:left], held[left:]
            left -= len(piece)
            whole.update(piece)
            return piece

        size, kept, http = 0, [], {}
        piece = block()
        if head.get("content-type", "").startswith("application/http"):
            http, piece = _until_blank_line(piece, block)
            piece = piece or block()
        while piece:
            size += len(piece)
            payload.update(piece)
            if keep_payload:
                kept.append(piece)
            piece = block()
        after = rest
        while piece := members.read():
            after += piece
        revisit = head.get("warc-type") == "revisit"
        yield {
            "offset": offset, "type": head.get("warc-type"), "record_id": head.get("warc-record-id", "").strip("<>") or None,
            "refers_to": head.get("warc-refers-to", "").strip("<>") or None, "uri": head.get("warc-target-uri"),
            "payload_bytes": int(http.get("content-length", 0)) if revisit else size,
            "payload_digest": payload.expected if revisit else payload.value(),
            "intact": left == 0 and after == b"\r\n\r\n" and whole.agrees() and (revisit or payload.agrees()),
            "payload": b"".join(kept) if keep_payload and not revisit else None}


def read_archives(files: DataFrame, keep_payload: bool = True) -> DataFrame:
    """All records of the archives that ``files`` (``file``) names; each file is streamed by one task.

    Returns ``file, offset, type, record_id, refers_to, uri, payload_bytes, payload_digest, intact, payload``.  A
    revisit has no payload, but the size and digest of the one it stands for.
    """
    schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
                        ("uri", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch["file"].to_pylist():
                system, place = fs.FileSystem.from_uri(file)
                with system.open_input_stream(place, compression=None) as stream:
                    held, size = [], 0
                    for found in read_records(stream, keep_payload):
                        held.append(found | {"file": file})
                        size += len(found["payload"] or b"") + 500
                        if size >= 4 << 20:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema)

    return files.select("file").repartition(max(1, files.count())).mapInArrow(work, RECORDS)


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Write the pages table as archives and list its pages as read back from them."""
    files = write_archives(spark.read.parquet(f"{source}/pages.parquet"), f"{work_folder(spark, 'llm')}/archives")

    def page(name: str):
        return F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    return read_archives(files, keep_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"), "intact")
