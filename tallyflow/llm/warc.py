"""Web archives in Zstandard-compressed WARC files that share a dictionary.

Each file starts with the dictionary in a skippable frame, as readers of
``.warc.zst`` files expect, and then holds one frame for each record, so that
any record can be read alone. An empty skippable frame follows each part; it
is the separator through which Spark writes the files, and readers pass it.

The dictionary is trained once, on at most ``DICTIONARY_PAGES`` pages (those
with the smallest hash of their id) and ``DICTIONARY_SAMPLE`` bytes of each.
It changes the size of the files, never their content.

Of the pages with equal payloads the one with the largest ``page_id`` is
stored as a response and the others as revisits that refer to it. Rows that
repeat a page, id and payload, are the same record and all stored alike. A page
without an id is a revisit if any page with an id has its payload. A NULL
payload is empty; a NULL url is left out.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.binary_files import read_files, write_parts
from tallyflow.session import scratch_path

DICTIONARY_PAGES = 500
DICTIONARY_SAMPLE = 16 << 10
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
_SKIP_DICTIONARY = b"\x5d\x2a\x4d\x18"          # magic number of the frame with the dictionary
_SEPARATOR = b"\x50\x2a\x4d\x18" + bytes(4)      # an empty skippable frame
_FLUSH = 4 << 20
_DATE = "2024-01-01T00:00:00Z"
_ID = re.compile(rb"<urn:page:(-?\d+)>")


def _record_id(page_id: int | None) -> str:
    return "<urn:page:none>" if page_id is None else f"<urn:page:{page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = _DATE) -> bytes:
    """One WARC record: a response, or a revisit if ``refers_to`` names the page that has the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page_id)}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_record_id(refers_to)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(pages: DataFrame) -> bytes:
    """A Zstandard dictionary from records of a bounded sample of the pages; empty without pages."""
    sample = (pages.orderBy(F.xxhash64("page_id", "url")).limit(DICTIONARY_PAGES)
              .select("page_id", "url", F.substring("html", 1, DICTIONARY_SAMPLE).alias("html")))
    records = [record(r.page_id, r.url, (r.html or "").encode(), None) for r in sample.toLocalIterator()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few records to train on: their text itself
        return b"".join(records)[:DICTIONARY_BYTES]


def with_revisits(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """``(page_id, url, html, refers_to)``: the page that has the same payload, NULL for responses."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = pages.withColumn("digest", F.unhex(F.sha1("html")))
    last = keyed.groupBy("digest").agg(F.max("page_id").alias("last_id"))
    revisit = (F.octet_length("html") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("last_id"))
    return keyed.join(last, "digest").select("page_id", "url", "html", F.when(revisit, F.col("last_id")).alias("refers_to"))


def _compressor(dictionary: bytes) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        parts = [_SKIP_DICTIONARY + len(dictionary).to_bytes(4, "little") + dictionary]
        waiting = 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                data = record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py())
                parts.append(compressor.compress(data))
                waiting += len(parts[-1])
                if waiting > _FLUSH:
                    yield pa.record_batch([pa.array(parts, pa.binary())], names=["part"])
                    parts, waiting = [], 0
        if parts:
            yield pa.record_batch([pa.array(parts, pa.binary())], names=["part"])
    return run


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Archive ``pages (page_id, url, html)`` under ``folder``, one file for each partition."""
    parts = with_revisits(pages, min_revisit_bytes).mapInArrow(_compressor(train_dictionary(pages)), "part binary")
    write_parts(parts, folder, _SEPARATOR)


def read_records(content: bytes) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """Header fields, in lower case, and block of each record in one archive file."""
    dictionary = None
    if content[:4] == _SKIP_DICTIONARY:
        dictionary = content[8:8 + int.from_bytes(content[4:8], "little")]
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=shared).stream_reader(content, read_across_frames=True), 1 << 20)
    while line := stream.readline():
        if line.strip():
            fields = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.partition(b":")
                fields[name.lower()] = value.strip()
            yield fields, stream.read(int(fields[b"content-length"]))


def _page(fields: dict[bytes, bytes], block: bytes) -> tuple:
    def named(key: bytes) -> int | None:
        found = _ID.match(fields.get(key, b""))
        return int(found[1]) if found else None

    head, _, payload = block.partition(b"\r\n\r\n")
    if fields[b"warc-type"] == b"revisit":
        size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)[1])
        digest = fields[b"warc-payload-digest"].removeprefix(b"sha1:").decode()
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return named(b"warc-record-id"), size, digest, fields[b"warc-type"].decode(), named(b"warc-refers-to")


def _archive_reader(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    for batch in batches:
        for content in batch.column("content"):
            rows = [_page(*r) for r in read_records(content.as_py())]
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of each archived record."""
    return read_files(spark, folder).mapInArrow(
        _archive_reader, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``pages`` written as archives and read back."""
    folder = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(spark, folder)
