"""Web archives in Zstandard-compressed WARC files, written and read by Spark.

A ``.warc.zst`` file starts with a skippable frame that holds a compression dictionary, followed by
one Zstandard frame per WARC record, so that any record can be read on its own and small pages
still compress well. Payloads that occur more than once are stored once: the page with the smallest
id keeps a ``response`` record, the others become ``revisit`` records that refer to it.

Files are written by Spark's text writer, which puts bytes on any storage that Spark reaches. The
separator that it writes behind each archive is an empty skippable frame, which readers pass over.
A file holds about ``ARCHIVE_BYTES`` of records (more only if a single record is larger).

Defined cases: a null payload counts as empty; empty payloads are payloads like any other; a page without a URL
gets its record id as target; repeated rows of the page that holds a payload are all responses; an
empty table gives no records; other columns are neither read nor written.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.sources import store
from dealcast.sources.tables import table_path

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
EMPTY_FRAME = struct.pack("<II", SKIPPABLE_FRAMES[0], 0).decode("ascii")
ZSTD_FRAME = 0xFD2FB528
ARCHIVE_BYTES = 16 << 20
#: What a dictionary learns from: the first records of its archive.
SAMPLE_RECORDS, DICTIONARY_BYTES = 200, 32 << 10
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


class BadArchive(ValueError):
    """An archive or a record that breaks its format."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    if not record_id.startswith("<urn:page:") or not record_id.endswith(">"):
        raise BadArchive(f"unknown record id {record_id!r}")
    return int(record_id[10:-1]) if record_id[10:-1] else None


def pack_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A WARC record of a page; ``first`` is the page that keeps the payload."""
    revisit = page_id != first
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or _record_id(page_id)[1:-1])
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _record_id(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", target),
        *([("WARC-Refers-To", _record_id(first)), ("WARC-Profile", SAME_PAYLOAD)] if revisit else []),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes, start: str) -> tuple[dict[str, str], bytes]:
    """Header fields and what follows them, after a first line that begins with ``start``."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode().split("\r\n")
    if not blank or not first.startswith(start):
        raise BadArchive(f"no {start} header")
    fields = dict(line.partition(": ")[::2] for line in lines)
    return {k.lower(): v for k, v in fields.items()}, rest


def unpack_record(record: bytes) -> dict:
    """The fields of a record, after checks of its headers, lengths and digest."""
    try:
        warc, rest = _headers(record, "WARC/1.")
        length = int(warc["content-length"])
        if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
            raise BadArchive(f"{len(rest) - 4} bytes in a record of {length}")
        http, payload = _headers(rest[:length], "HTTP/1.")
        size, digest = int(http["content-length"]), warc["warc-payload-digest"].removeprefix("sha1:")
        revisit = warc["warc-type"] == "revisit"
        if revisit and payload or not revisit and (len(payload) != size or payload_digest(payload) != digest):
            raise BadArchive("the payload doesn't fit its length and digest")
        return {"page_id": _page_id(warc["warc-record-id"]), "url": warc["warc-target-uri"], "record_type": warc["warc-type"],
                "refers_to": _page_id(warc["warc-refers-to"]) if revisit else None,
                "payload_bytes": size, "payload_digest": digest, "payload": None if revisit else payload}
    except KeyError as missing:
        raise BadArchive(f"no field {missing}") from missing


def pack_archive(records: list[bytes]) -> bytes:
    """An archive with a dictionary of its own."""
    try:
        words = zstandard.train_dictionary(DICTIONARY_BYTES, records[:SAMPLE_RECORDS])
    except zstandard.ZstdError:  # too few or too small to train on: a record itself serves as dictionary
        words = zstandard.ZstdCompressionDict(records[0][:DICTIONARY_BYTES])
    data = words.as_bytes()
    packer = zstandard.ZstdCompressor(dict_data=words, write_checksum=True)
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(data)), data, *map(packer.compress, records)])


def unpack_archive(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, one frame each."""
    view, at, words = memoryview(archive), 0, None
    while at < len(view):
        if len(view) - at < 8:
            raise BadArchive("cut off within a frame header")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE_FRAMES:
            frame = bytes(view[at + 8 : at + 8 + size])
            if len(frame) != size:
                raise BadArchive("cut off within a skippable frame")
            if at == 0 and magic == DICTIONARY_FRAME:
                packed = frame[:4] == struct.pack("<I", ZSTD_FRAME)
                words = zstandard.ZstdCompressionDict(zstandard.decompress(frame) if packed else frame)
            at += 8 + size
            continue
        reader, parts = zstandard.ZstdDecompressor(dict_data=words).decompressobj(), []
        while not reader.eof:
            if at >= len(view):
                raise BadArchive("cut off within a record")
            piece = view[at : at + 65536]
            parts.append(reader.decompress(piece))
            at += len(piece) - len(reader.unused_data)
        yield b"".join(parts)


def _pack(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([pack_archive(records)], pa.binary())], ["archive"])

        records, size = [], 0
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in ("page_id", "url", "payload", "first")), strict=True):
                records.append(pack_record(*row, date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield done()
                    records, size = [], 0
        if records:
            yield done()

    return run


def with_first_page(pages: DataFrame) -> DataFrame:
    """Pages (``page_id``, ``url``, ``payload``) with ``first``, the smallest id among those of equal payload.

    Only payloads that occur again are looked up, in a stored table that isn't partitioned by them, so that the pages of
    a very common one can be split over several tasks.
    """
    rows = pages.withColumn("digest", F.sha1("payload"))
    again = rows.groupBy("digest").agg(F.min("page_id").alias("least"), F.count("*").alias("n")).filter("n > 1").hint("rebalance").checkpoint()
    first = F.when(F.col("n").isNull(), F.col("page_id")).otherwise(F.col("least"))
    return rows.join(again, "digest", "left").select("page_id", "url", "payload", first.alias("first"))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html", min_bytes: int = 0) -> None:
    """Writes a record per page to new ``.warc.zst`` archives in the folder ``path``.

    Payloads of fewer than ``min_bytes`` bytes are stored each time.
    """
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    alone = F.octet_length("payload") < min_bytes
    stored = with_first_page(rows).withColumn("first", F.when(alone, F.col("page_id")).otherwise(F.col("first")))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = stored.mapInArrow(_pack(date), "archive binary")
    (archives.select(F.col("archive").cast("string")).write
     .option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 1).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in a folder."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                           ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for record in unpack_archive(archive.as_py()):
                    rows.append(unpack_record(record))
                    size += len(record)
                    if size >= ARCHIVE_BYTES // 4:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(unpack, RECORD)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives ``pages`` and reads the records back."""
    path = store.output_path(spark, "archives", uuid.uuid4().hex)
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
