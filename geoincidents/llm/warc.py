"""Web pages as WARC archives, written and read in bounded chunks.

A record is a list of rows (record, chunk number, bytes), each one complete
WARC record of its own: a payload over the chunk size continues in segments,
as the format provides. Spark's text writer puts the chunks into archive
files and its text reader takes them apart again, so archives live on any
storage that Spark can reach, and no step after the scan holds a whole
payload. Digests are updated chunk by chunk.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoincidents.session import fresh_folder
from geoincidents.sources.tables import read_table

CHUNK_BYTES = 1 << 20
MIN_REVISIT_BYTES = 1000
"""Smaller payloads are always stored, however often they occur."""
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_DATE = "1970-01-01T00:00:00Z"
"""Date of records whose time of capture is not known."""

_ID_SPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the name space for URLs
_READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record_id(page_id: int, segment: int = 1) -> str:
    return f"<urn:uuid:{uuid.uuid5(_ID_SPACE, f'page:{page_id}:{segment}')}>"


def _header(fields: list[tuple[str, object]]) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields)]
    return "\r\n".join(lines).encode() + RECORD_END


def record_chunks(page_id: int, url: str | None, payload: memoryview, digest: str, refers_to: int | None,
                  chunk_bytes: int = CHUNK_BYTES) -> Iterator[bytes]:
    """The WARC records of one page without their closing line ends: one, or one for each segment."""
    target = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "") or "about:blank"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    known = [("WARC-Date", CAPTURE_DATE), ("WARC-Target-URI", target), ("WARC-Page-ID", page_id)]
    first = known + [("WARC-Payload-Digest", f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"),
                     ("Content-Type", "application/http; msgtype=response")]
    if refers_to is not None:
        yield _header([("WARC-Type", "revisit"), ("WARC-Record-ID", _record_id(page_id)), *first,
                       ("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _record_id(refers_to)),
                       ("WARC-Refers-To-Page-ID", refers_to), ("Content-Length", len(http))]) + http
        return
    n = max(1, -(-len(payload) // chunk_bytes))
    for segment in range(1, n + 1):
        part = payload[(segment - 1) * chunk_bytes:segment * chunk_bytes]
        block = (http if segment == 1 else b"") + bytes(part)
        fields = [("WARC-Type", "response" if segment == 1 else "continuation"),
                  ("WARC-Record-ID", _record_id(page_id, segment)), *(first if segment == 1 else known)]
        if n > 1:
            fields.append(("WARC-Segment-Number", segment))
        if segment > 1:
            fields.append(("WARC-Segment-Origin-ID", _record_id(page_id)))
        if 1 < n == segment:
            fields.append(("WARC-Segment-Total-Length", len(http) + len(payload)))
        yield _header([*fields, ("Content-Length", len(block))]) + block


def _chunk_rows(chunk_bytes: int):
    names = ["page_id", "chunk_no", "chunk", "sha1_so_far"]
    types = [pa.int64(), pa.int32(), pa.binary(), pa.string()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("page_id", "url", "digest", "refers_to")]
            for page_id, url, digest, refers_to, value in zip(*columns, batch["payload"]):
                payload, state = memoryview(value.as_buffer()), hashlib.sha1()
                for number, chunk in enumerate(record_chunks(page_id, url, payload, digest, refers_to, chunk_bytes)):
                    state.update(payload[number * chunk_bytes:(number + 1) * chunk_bytes])
                    held.append((page_id, number, chunk, state.hexdigest()))
                    size += len(chunk)
                    if size > 4 * chunk_bytes:
                        yield _table(held, names, types)
                        held, size = [], 0
        if held:
            yield _table(held, names, types)
    return rows


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def page_records(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES, chunk_bytes: int = CHUNK_BYTES,
                 id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The record table of the pages: ``page_id``, ``chunk_no`` (from 0), ``chunk`` and ``sha1_so_far``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one
    with the largest id is stored, and the others refer to it. The digest of a
    chunk covers the payload up to its end. A null payload counts as empty and
    a null URL as ``about:blank``. Rows without an id are left out, since no
    record could name them; each row that repeats an id gets its own record.
    Other columns are not read.
    """
    payload = F.coalesce(F.col(html_column).cast("string"), F.lit("")).cast("binary")
    rows = (pages.where(F.col(id_column).isNotNull())
            .select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"),
                    payload.alias("payload"))
            .withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")}))
    repeated = (rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest", "size")
                .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (rows.join(repeated, ["digest", "size"], "left")
            .select("page_id", "url", "payload", "digest",
                    F.when(F.col("stored") != F.col("page_id"), F.col("stored")).alias("refers_to"))
            .mapInArrow(_chunk_rows(chunk_bytes), "page_id long, chunk_no int, chunk binary, sha1_so_far string"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write a record table as compressed archive files, each a plain sequence of WARC records when unpacked."""
    (records.select(F.col("chunk").cast("string").alias("value"))
     .write.option("lineSep", RECORD_END.decode()).option("compression", "gzip").text(path))


class _ArchiveReader:
    """Takes the bytes of archives in order and keeps no more than a header of them."""

    def __init__(self):
        self.header = b""
        self.left = self.gap = 0  # bytes to come of the record's block, and of the line ends after it
        self.page: dict[str, str] | None = None
        self.pages: list[tuple] = []

    def feed(self, data: memoryview | bytes) -> None:
        while len(data):
            if self.left:
                part, data = data[:self.left], data[self.left:]
                self.left -= len(part)
                self._read_block(bytes(part))
            elif self.gap:
                part, data = data[:self.gap], data[self.gap:]
                self.gap -= len(part)
            else:
                before = len(self.header)
                self.header += bytes(data)
                end = self.header.find(RECORD_END)
                if end < 0:
                    return
                data = data[end + len(RECORD_END) - before:]
                self._start_record(self.header[:end].decode())
                self.header = b""

    def _start_record(self, header: str) -> None:
        version, *lines = header.split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:80]!r}")
        fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        self.left, self.gap = int(fields["content-length"]), len(RECORD_END)
        if fields["warc-type"] != "continuation":
            self.finish_page()
            self.page, self.http, self.in_http, self.state, self.size = fields, b"", True, hashlib.sha1(), 0

    def _read_block(self, part: bytes) -> None:
        if self.in_http:
            self.http += part
            head, end, part = self.http.partition(RECORD_END)
            if not end:
                return
            self.in_http, self.http = False, head
        self.state.update(part)
        self.size += len(part)

    def finish_page(self) -> None:
        """Check the page whose records have all come, and keep its row."""
        if self.page is None:
            return
        page, self.page = self.page, None
        size = int(self.http.rpartition(b"Content-Length: ")[2])
        digest = base64.b32decode(page["warc-payload-digest"].removeprefix("sha1:")).hex()
        if page["warc-type"] == "response" and (self.size, self.state.hexdigest()) != (size, digest):
            raise ValueError(f"the payload of {page['warc-record-id']} differs from its length or digest")
        refers_to = page.get("warc-refers-to-page-id")
        self.pages.append((int(page["warc-page-id"]), size, digest, page["warc-type"], refers_to and int(refers_to)))


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    reader = _ArchiveReader()
    for batch in batches:
        for value in batch["value"]:
            reader.feed(memoryview(value.as_buffer()))
            reader.feed(RECORD_END)  # Spark's reader took it out
        if reader.pages:
            yield _table(reader.pages, names, types)
            reader.pages = []
    reader.finish_page()
    if reader.pages:
        yield _table(reader.pages, names, types)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages of archive files written by ``write_archives``.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1 in hex),
    ``record_type`` (response or revisit) and ``refers_to`` (the stored page
    of a revisit). Every stored payload is read whole, in chunks, and a
    difference from its recorded length or digest is an error.
    """
    return (spark.read.option("lineSep", RECORD_END.decode()).text(path)
            .select(F.col("value").cast("binary").alias("value")).mapInArrow(_read_records, _READ))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to archives in the shared folder and read them back."""
    path = fresh_folder(spark, "archives")
    write_archives(page_records(read_table(spark, data_dir, "pages")), path)
    return read_archives(spark, path)
