"""Write web archives (WARC 1.1, ISO 28500) and read them as a table of payload chunks.

Each task streams its own gzip file, with one member per record. Payloads are read as rows keyed by
record ID and chunk number, each with a running SHA-256. Memory use is bounded by the chunk size
regardless of record size, and a record's last row holds the digest of its full payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.runtime import (
    map_batches,
    map_partitions,
    read_table,
    checkpoint_stage,
)
from orderloom.sources.filesystem import FileSystem, resolve_arrow_path
from orderloom.sources.scratch import create_scratch_folder

CHUNK_BYTES = 2**16
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_GZIP_LEVEL = 3
_MAX_HEADER_BYTES = 2**20
_BATCH_BYTES = 2**21
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
# Errors raised by corrupt data. Storage errors are excluded so that Spark retries the task.
_CORRUPTION_ERRORS = (ValueError, EOFError, zlib.error, gzip.BadGzipFile)

_CHUNK_ARROW_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "digest_matches": pa.bool_(),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Return a deterministic ID that revisit records and task retries can recompute."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_id, url, digest)))}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_SAFE_CHARACTERS)


def _iter_record_parts(
    page: dict, payload: memoryview, date: str
) -> Iterator[bytes | memoryview]:
    """Yield one record's headers, its body in chunks of at most ``CHUNK_BYTES``, and its trailer."""
    original = page["original"]
    digest = page["digest"]
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    body = payload[:0] if original else payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_head) + len(body),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    yield f"WARC/1.1\r\n{lines}\r\n{http_head}".encode()
    for start in range(0, len(body), CHUNK_BYTES):
        yield body[start : start + CHUNK_BYTES]
    yield b"\r\n\r\n"


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temp file, then rename it. Retries use the same final name."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, base_path = resolve_arrow_path(folder)
    filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{base_path}/_draft-{uuid.uuid4().hex}"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as out:
        for batch in chain([first_batch], batches):
            for page, payload in zip(
                batch.drop_columns("payload").to_pylist(), batch["payload"]
            ):
                compressor = zlib.compressobj(_GZIP_LEVEL, wbits=31)
                for part in _iter_record_parts(
                    page, memoryview(payload.as_buffer()), date
                ):
                    out.write(compressor.compress(part))
                out.write(compressor.flush())
            record_count += len(batch)
    fs.move(temp_path, f"{base_path}/{filename}")
    yield pa.record_batch(
        {"archive": [f"{folder}/{filename}"], "n_records": [record_count]}
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new or empty folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is
    written as a response and the others as revisits. Returns each ``archive`` and its ``n_records``.

    Null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Null IDs sort
    last, with ties broken by URL. Duplicate rows yield identical records. Other columns are ignored.
    """
    fs = FileSystem(pages.sparkSession, folder)
    if fs.has_entries(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder(folder)
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long"), "url", payload, sha2(payload, 256)
    )
    pages = pages.toDF("page_id", "url", "payload", "digest")

    sort_key = struct(isnull("page_id").alias("has_no_id"), "page_id", "url")
    by_digest = pages.where(octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        F.min(sort_key).alias("original"), F.count("*").alias("n")
    ).where("n > 1")
    records = pages.join(
        checkpoint_stage(originals.drop("n")), "digest", "left"
    ).withColumn("original", when(col("original") != sort_key, col("original")))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = partial(_write_archive, folder=fs.qualified(folder), date=date)
    return checkpoint_stage(
        map_partitions(records, writer, "archive string, n_records long")
    )


def _read_header_block(stream: io.BufferedReader, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _read_header_fields(stream: io.BufferedReader) -> dict[str, str] | None:
    """Return the next record's header fields keyed by lowercase name, or ``None`` at EOF."""
    while (header := _read_header_block(stream, _MAX_HEADER_BYTES)).isspace():
        pass
    if not header:
        return None
    if not header.startswith(b"WARC/") or not header.endswith((b"\n\r\n", b"\n\n")):
        raise ValueError(f"No whole record header at {header[:40]!r}")
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip() for name, colon, value in fields if colon}


class _PayloadDigests:
    """Incrementally hash a payload with SHA-256 and the algorithm declared in its record header."""

    def __init__(self, fields: dict[str, str]):
        algorithm, _, self._stated = (
            fields.get("warc-payload-digest", "").lower().partition(":")
        )
        has_full_payload = (
            fields.get("warc-type") != "revisit" and "warc-segment-number" not in fields
        )
        self._algorithm = (
            algorithm if has_full_payload and algorithm in _DIGEST_ALGORITHMS else None
        )
        self._running = {
            name: hashlib.new(name) for name in {"sha256", self._algorithm} if name
        }

    def update(self, chunk: bytes) -> None:
        for digest in self._running.values():
            digest.update(chunk)

    def sha256(self) -> str:
        return self._running["sha256"].hexdigest()

    def is_as_stated(self) -> bool | None:
        if not self._algorithm:
            return None
        digest = self._running[self._algorithm].digest()
        base32 = base64.b32encode(digest).decode().lower()
        return self._stated in (digest.hex(), base32, base32.rstrip("="))


def _read_chunks(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[dict]:
    while (fields := _read_header_fields(stream)) is not None:
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("A record lacks its Content-Length")
        length = int(fields["content-length"])
        http_head = b""
        if fields.get("content-type", "").startswith("application/http"):
            http_head = _read_header_block(stream, min(length, _MAX_HEADER_BYTES))
        length = length - len(http_head)
        bytes_read = 0
        digests = _PayloadDigests(fields)
        for chunk_no in count():
            chunk = stream.read(read_size := min(chunk_bytes, length - bytes_read))
            if len(chunk) < read_size:
                raise ValueError("The archive ends within a record")
            digests.update(chunk)
            bytes_read += read_size
            yield {
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "headers": fields,
                "http_head": http_head,
                "chunk_no": chunk_no,
                "is_last": bytes_read == length,
                "bytes_so_far": bytes_read,
                "digest_so_far": digests.sha256(),
                "digest_matches": (
                    digests.is_as_stated() if bytes_read == length else None
                ),
                "payload": chunk,
            }
            if bytes_read == length:
                break


def _read_archive_chunks(
    archive: str, chunk_bytes: int, strict: bool
) -> Iterator[dict]:
    fs, path = resolve_arrow_path(archive)
    # Arrow's decompressor reads far ahead and would lose valid records just before a corrupt one.
    is_gzip = path.endswith(".gz")
    with fs.open_input_stream(
        path, compression=None if is_gzip else "detect"
    ) as source:
        stream = (
            gzip.open(source) if is_gzip else io.BufferedReader(source, CHUNK_BYTES)
        )
        try:
            yield from _read_chunks(stream, chunk_bytes)
        except _CORRUPTION_ERRORS as error:
            if strict:
                raise ValueError(f"{archive}: {error}") from error
            yield {"fault": str(error)}


def _read_archives(
    listing: pa.RecordBatch, chunk_bytes: int, with_payload: bool, strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive in listing["archive"].to_pylist():
        for row in _read_archive_chunks(archive, chunk_bytes, strict):
            buffered_bytes += (
                1024 + len(row.get("payload", b"")) + len(row.get("http_head", b""))
            )
            rows.append(
                row | {"archive": archive} | ({} if with_payload else {"payload": None})
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _CHUNK_ARROW_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _CHUNK_ARROW_SCHEMA)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder's ``*.warc`` and ``*.warc.gz`` paths in an ``archive`` column."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    return spark.read.load(folder, "binaryFile", **options).selectExpr(
        "path AS archive"
    )


def read_chunks(
    archives: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    with_payload: bool = True,
    strict: bool = True,
) -> DataFrame:
    """Read each listed ``archive`` into rows keyed by ``record_id`` and ``chunk_no``.

    Each row holds up to ``chunk_bytes`` of ``payload``, plus the cumulative length and SHA-256.
    Every record has an ``is_last`` row, even if it is empty. ``headers`` holds the WARC fields keyed
    by lowercase name. The payload is returned as stored and excludes ``http_head``. On the last row,
    ``digest_matches`` indicates whether the payload matches the record's declared digest. It is
    null when there is nothing to verify, such as for revisits and segments.

    A corrupt archive fails the job. With ``strict=False``, records before the corruption are
    returned, followed by a row with the error in ``fault``. Storage errors always fail the task.
    """
    listing = archives.select("archive").dropna()
    reader = partial(
        _read_archives,
        chunk_bytes=chunk_bytes,
        with_payload=with_payload,
        strict=strict,
    )
    partitioned = listing.repartitionByRange(max(listing.count(), 1), "archive")
    return map_batches(
        partitioned, reader, from_arrow_schema(_CHUNK_ARROW_SCHEMA).toDDL()
    )


def resolve_records(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with its resolved payload size and digest.

    For a revisit, ``refers_to`` is the ``page_id`` of the original response. If that response is
    missing from ``chunks``, the size, digest and ``refers_to`` are null.
    """
    records = checkpoint_stage(
        chunks.where("is_last AND record_type IN ('response', 'revisit')").selectExpr(
            "try_cast(headers['warc-page-id'] AS BIGINT) AS page_id",
            "bytes_so_far AS payload_bytes",
            "digest_so_far AS payload_digest",
            "record_type",
            "headers['warc-target-uri'] AS url",
            "IF(record_type = 'revisit', headers['warc-refers-to'], record_id) AS response_id",
        )
    )
    responses = records.where("record_type = 'response'")
    payloads = responses.selectExpr(
        "response_id", "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = revisits.join(payloads.distinct(), "response_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Archive all pages to a scratch folder, then read back each page's record metadata."""
    pages = read_table(spark, location, "pages", "page_id", "url", "html")
    archives = write_archives(pages, create_scratch_folder(spark, "archives"))
    return resolve_records(read_chunks(archives, with_payload=False)).drop("url")
