"""WARC archives written by Spark, and a reader that salvages what damaged ones still hold.

Records are written with Spark's text writer, whose line separator is the pair
of empty lines that ends every record, so archives can lie on any storage that
Spark reaches.  The reader checks each record's version line, length, closing
lines and payload digest.  After a failed check it looks for the next valid gzip
member or version line, goes on from there, and reports the bytes between.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import logging
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.scratch import Scratch

_log = logging.getLogger(__name__)

VERSION = b"WARC/1.1"
END = b"\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes per archive at most, on average; a task reads one archive at a time.
ARCHIVE_BYTES = 16 << 20
#: Bytes of a gzip member that are unpacked at once.
ZIPPED_AT_ONCE = 1 << 16
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\r\n")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@dataclass
class Record:
    """One record, or a gap of `length` quarantined bytes when `headers` is None."""

    offset: int
    length: int
    headers: dict[str, str] | None
    payload: bytes = b""
    reason: str = field(default="")


def _parse(data: bytes, at: int) -> Record:
    """The record at `at`; a ValueError names the check that failed."""
    if not _VERSION_LINE.match(data, at):
        raise ValueError("no version line")
    stop = data.find(END, at)
    if stop < 0:
        raise ValueError("header has no end")
    headers = {}
    for line in data[at:stop].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError("malformed header line")
        headers[name.decode("utf-8", "replace").strip().lower()] = value.decode("utf-8", "replace").strip()
    size = headers.get("content-length", "")
    if not re.fullmatch(r"[0-9]+", size):
        raise ValueError("no content length")
    start, end = stop + len(END), stop + len(END) + int(size)
    if data[end : end + len(END)] != END:
        raise ValueError("content does not end where it should")
    payload = data[start:end]
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if digest and headers.get("warc-type") != "revisit" and digest != payload_digest(payload):
        raise ValueError("payload digest differs")
    return Record(at, end + len(END) - at, headers, payload)


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at `at`, and where it ends."""
    unzip, content = zlib.decompressobj(31), []
    while not unzip.eof:
        if at >= len(data):
            raise ValueError("gzip member is cut off")
        try:
            content.append(unzip.decompress(data[at : at + ZIPPED_AT_ONCE]))
        except zlib.error as e:
            raise ValueError(f"gzip member: {e}") from e
        at = min(at + ZIPPED_AT_ONCE, len(data))
    return b"".join(content), at - len(unzip.unused_data)


def read_archive(data: bytes) -> Iterator[Record]:
    """All intact records of a plain or gzipped archive in order, and a gap for each stretch between them."""
    at, bad_from, reason = 0, None, ""

    def gap(to: int) -> Iterator[Record]:
        if bad_from is not None:
            yield Record(bad_from, to - bad_from, None, reason=reason)

    while at < len(data):
        try:
            if data.startswith(b"\x1f\x8b", at):
                content, end = _member(data, at)
                record = _parse(content, 0)
                if record.length != len(content):
                    raise ValueError("member holds more than a record")
                record.offset, record.length = at, end - at
            else:
                record = _parse(data, at)
        except ValueError as e:
            if bad_from is None:
                bad_from, reason = at, str(e)
            marks = [data.find(b"\x1f\x8b\x08", at + 1)]
            line = _VERSION_LINE.search(data, at + 1)
            marks.append(line.start() if line else -1)
            at = min((m for m in marks if m >= 0), default=len(data))
            continue
        yield from gap(at)
        bad_from = None
        yield record
        at = record.offset + record.length
    yield from gap(len(data))


def _line(text: str | None) -> str:
    """A header value: percent-coded where it would break the line."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", text or "")


def _records(batches, date: str):
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            payload = (row["html"] or "").encode()
            again = row["refers_to"] is not None
            headers = [
                ("WARC-Type", "revisit" if again else "response"),
                ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"),
                ("WARC-Date", date),
                ("WARC-Target-URI", _line(row["url"])),
                ("WARC-Payload-Digest", f"sha1:{row['digest']}"),
                ("X-Page-ID", "" if row["page_id"] is None else str(row["page_id"])),
                ("X-Payload-Length", str(len(payload))),
            ]
            if again:
                headers += [("WARC-Profile", REVISIT), ("X-Refers-To-Page-ID", str(row["refers_to"]))]
                payload = b""
            headers.append(("Content-Length", str(len(payload))))
            head = b"\r\n".join([VERSION, *(f"{k}: {v}".encode() for k, v in headers)])
            out.append(head + END + payload)
        yield pa.record_batch({"record": pa.array(out, pa.binary())})


def _page_digests(batches):
    for batch in batches:
        payloads = [(h or "").encode() for h in batch.column("html").to_pylist()]
        yield pa.record_batch(
            {
                "page_id": batch.column("page_id"),
                "size": pa.array([len(p) for p in payloads], pa.int64()),
                "digest": pa.array([payload_digest(p) for p in payloads]),
            }
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    scratch: Scratch,
    least_bytes: int = 0,
    captured: datetime.datetime | None = None,
) -> None:
    """Write one record per row of `pages` (page_id, url, html) to WARC files in the new `folder`.

    Of records with equal payloads of at least `least_bytes` bytes, the one with
    the largest page_id is a response and the others revisit it.  Null html is
    an empty payload, a null url an empty one.  Repeated rows of the largest
    page_id are all responses, and so are rows without a page_id.  `captured` is
    the records' date, by default the time of this call.

    Only digests are compared.  The pages themselves go from their input splits
    straight into archives, unless the list of revisits is too long for Spark to
    broadcast.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    sized = scratch.save("payloads", rows.mapInArrow(_page_digests, "page_id long, size long, digest string"))
    latest = scratch.save(
        "latest",
        sized.groupBy("digest").agg(F.max("page_id").alias("latest"), F.first("size").alias("size"), F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) & (F.col("size") >= least_bytes))
        .select(F.col("digest").alias("d"), "latest"),
    )
    targets = scratch.save(
        "targets",
        sized.join(latest, F.col("digest") == F.col("d")).where("page_id < latest")
        .select(F.col("page_id").alias("from_id"), F.col("digest").alias("from_digest"), "latest").distinct(),
    )
    whole = sized.agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes")).first()
    rows_per_archive = max(1, whole["rows"] * ARCHIVE_BYTES // max(whole["bytes"] or 0, ARCHIVE_BYTES))
    date = (captured or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    @F.pandas_udf("string")
    def digest(html):
        return html.map(lambda h: payload_digest((h or "").encode()))

    (
        rows.withColumn("digest", digest("html"))
        .join(targets, (F.col("page_id") == F.col("from_id")) & (F.col("digest") == F.col("from_digest")), "left")
        .select("page_id", "url", "html", "digest", F.col("latest").alias("refers_to"))
        .mapInArrow(lambda batches: _records(batches, date), "record binary")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", END.decode())
        .option("maxRecordsPerFile", rows_per_archive)
        .text(folder)
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record and every quarantined gap of the archives in `folder`.

    Returns file, offset, length, headers (map, lower-case names; null for a
    gap), payload and reason (of a gap).
    """

    def read(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                held: list[Record] = []
                for record in read_archive(content.as_py()):
                    held.append(record)
                    if len(held) == 200:
                        yield _table(path, held)
                        held = []
                yield _table(path, held)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(
        read, "file string, offset long, length long, headers map<string,string>, payload binary, reason string"
    )


def _table(path: str, records: list[Record]) -> pa.RecordBatch:
    maps = [None if r.headers is None else list(r.headers.items()) for r in records]
    return pa.record_batch(
        {
            "file": pa.array([path] * len(records), pa.string()),
            "offset": pa.array([r.offset for r in records], pa.int64()),
            "length": pa.array([r.length for r in records], pa.int64()),
            "headers": pa.array(maps, pa.map_(pa.string(), pa.string())),
            "payload": pa.array([r.payload for r in records], pa.binary()),
            "reason": pa.array([r.reason or None for r in records], pa.string()),
        }
    )


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write `pages` (page_id, url, html) to WARC archives and read them back.

    Returns per page: page_id, url, payload_bytes and payload_digest of its full
    payload, record_type (response or revisit) and refers_to (the page_id that a
    revisit points to).  A null html is an empty payload and a null url an empty
    one; repeated rows and null page_ids each have a record, and an empty table
    gives an empty one.  Bytes that the reader could not make sense of are
    stored as `gaps` beside the archives, and a warning counts them.
    """
    scratch = Scratch(pages.sparkSession, "warc")
    folder = f"{scratch.folder}/archives"
    write_archives(pages, folder, scratch)
    scratch.drop("payloads", "latest", "targets")
    head = lambda name: F.element_at("headers", name)
    number = lambda name: F.when(head(name) != "", head(name).cast("long"))
    read = read_archives(pages.sparkSession, folder).withColumn("payload", F.octet_length("payload"))
    read = scratch.save("records", read)
    gaps = scratch.save("gaps", read.where("headers is null").select("file", "offset", "length", "reason"))
    lost = gaps.agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("bytes")).first()
    if lost["n"]:
        _log.warning("%d gaps of %d bytes in %s; see %s/gaps", lost["n"], lost["bytes"], folder, scratch.folder)
    revisit = head("warc-type") == "revisit"
    return read.where("headers is not null").select(
        number("x-page-id").alias("page_id"),
        head("warc-target-uri").alias("url"),
        F.when(revisit, number("x-payload-length")).otherwise(F.col("payload")).cast("long").alias("payload_bytes"),
        F.regexp_replace(head("warc-payload-digest"), "^sha1:", "").alias("payload_digest"),
        head("warc-type").alias("record_type"),
        number("x-refers-to-page-id").alias("refers_to"),
    )
