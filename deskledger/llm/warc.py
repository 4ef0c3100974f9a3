"""Read and write Zstandard-compressed WARC archives, one task per file.

An archive starts with a skippable frame containing a compression dictionary, followed by one frame
per record. Files are streamed, so a task buffers only a few records regardless of file size.
Any filesystem that Arrow can open by URI is supported: a shared directory, HDFS, S3 or GCS.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskledger.llm.batches import SLICE_BYTES, iter_slices
from deskledger.llm.frames import sparse_lookup, stage_to_storage, sanitize_text
from deskledger.llm.warc_format import (
    FrameReader,
    WarcError,
    build_record,
    build_dictionary_frame,
    parse_record,
    sha1_base32,
)
from deskledger.sources.store import Store

DICTIONARY_BYTES = 1 << 15
RECORD_SCHEMA = (
    "path string, offset long, length long, fields map<string, string>, "
    "http_headers map<string, string>, payload binary, error string"
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_INVALID_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path)


def _escape_field(value: object) -> str | None:
    return (
        None
        if value is None
        else _INVALID_FIELD_CHARS.sub(lambda match: quote(match[0]), str(value))
    )


def _record_id(page_id: object, url: str | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_id, url, digest)))}>"


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["html"].encode()
    digest = sha1_base32(payload)
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header += b"Content-Length: %d\r\n\r\n" % len(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_field(page["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": _escape_field(page["page_id"]),
    }
    if not (original := page["revisits"]):
        return build_record(fields, http_header + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
        "WARC-Refers-To-Target-URI": _escape_field(original["url"] or "about:blank"),
        "Refers-To-Page-ID": _escape_field(original["page_id"]),
    }
    return build_record(fields, http_header)


def _take_leading_records(records: Iterator[bytes], byte_budget: int) -> list[bytes]:
    leading_records = []
    while byte_budget > 0 and (record := next(records, None)):
        leading_records.append(record)
        byte_budget -= len(record)
    return leading_records


def _train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Train a dictionary on chunks of the sample records, repeating chunks if there are too few."""
    data = b"".join(sample[:SLICE_BYTES] for sample in samples)
    chunks = [data[start : start + 4096] for start in range(0, len(data), 4096)]
    chunks *= 16 // len(chunks) + 1
    return zstandard.train_dictionary(DICTIONARY_BYTES, chunks, k=256, d=8, f=16)


def _write_file(path: str, records: Iterator[bytes], level: int) -> int:
    """Write to a hidden temp file, then rename it so readers never see a partial archive."""
    if not (samples := _take_leading_records(records, SLICE_BYTES // 2)):
        return 0
    dictionary = _train_dictionary(samples)
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    file_system, target = _resolve_filesystem(path)
    folder, _, name = target.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    record_count = 0
    with file_system.open_output_stream(temp_path, None, SLICE_BYTES) as out:
        out.write(build_dictionary_frame(dictionary))
        for record in chain(samples, records):
            out.write(compressor.compress(record))
            record_count += 1
    file_system.move(temp_path, target)
    return record_count


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``revisits``: the original page's ID and URL for duplicate payloads, otherwise null."""
    html = sanitize_text("html")
    payloads = pages.select(
        "page_id", "url", html.alias("html"), F.sha2(html, 256).alias("key")
    )
    first_page = F.min(F.struct(F.isnull("page_id").alias("no_id"), "page_id", "url"))
    duplicates = (
        payloads.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("key")
        .agg(first_page.alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    joined = sparse_lookup(
        payloads, stage_to_storage(duplicates, "repeated-payloads"), "key", "left"
    )
    revisits_expr = (
        "if(first.page_id <=> page_id and first.url <=> url, null, first) as revisits"
    )
    return joined.selectExpr("page_id", "url", "html", revisits_expr)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    level: int = 3,
) -> DataFrame:
    """Write one record per page to a new ``folder``; return each file's ``path`` and ``records``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the first page by ID (nulls last), then URL, is written
    as a response, and the rest as revisit records with only the payload's length and digest.
    Duplicate rows produce duplicate records. Non-null IDs are stored in ``Page-ID`` and
    ``Refers-To-Page-ID``. A null or empty URL becomes ``about:blank``, and spaces and control
    characters in URLs are percent-encoded.

    Each partition is written to one file, which a task retry overwrites in full. Raises
    ``FileExistsError`` if the folder already exists.
    """
    parent, _, name = folder.rstrip("/").rpartition("/")
    store = Store(pages.sparkSession, parent or ".")
    if store.exists(name):
        raise FileExistsError(folder)
    location = quote(f"{store.location()}/{name}", safe="/:@")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for part in iter_slices(batch)
            for row in part.to_pylist()
        )
        path = f"{location}/pages-{TaskContext.get().partitionId():05d}.warc.zst"
        if record_count := _write_file(
            path, (_build_page_record(row, date) for row in rows), level
        ):
            yield pa.record_batch({"path": [path], "records": [record_count]})

    files = _mark_revisits(pages, min_revisit_bytes).mapInArrow(
        write_partition, "path string, records long"
    )
    return stage_to_storage(files, "archive-list")


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.zst`` file under ``folder``."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst")
    files = reader.option("recursiveFileLookup", True).load(folder)
    return files.select(F.col("_metadata.file_path").alias("path"))


def _read_file(path: str, max_record_bytes: int) -> Iterator[dict]:
    file_system, source = _resolve_filesystem(path)
    with file_system.open_input_stream(source, None, SLICE_BYTES) as stream:
        reader = FrameReader(stream, max_record_bytes)
        try:
            for frame, length in reader:
                row = {"path": path, "offset": reader.offset, "length": length}
                try:
                    fields, http_headers, payload = parse_record(reader.decode(frame))
                    yield row | {
                        "fields": fields,
                        "http_headers": http_headers,
                        "payload": payload,
                    }
                except WarcError as error:
                    yield row | {"error": str(error)}
        except WarcError as error:
            yield {"path": path, "offset": reader.offset, "error": str(error)}


def _iter_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload", b"")) + 512
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def read_archives(
    files: DataFrame, strict: bool = True, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read the archives listed in ``path`` (URIs or absolute paths) into one row per record.

    ``offset`` and ``length`` locate the record's frame. ``fields`` and ``http_headers`` have
    lowercase keys, and ``payload`` is the block without its HTTP headers. The dictionary may be
    uncompressed, compressed or absent. Each frame must pass its checksum and contain exactly one
    record of at most ``max_record_bytes``, with a supported version, all required fields, and
    content matching the declared length and digests.

    In ``strict`` mode, a format error fails the job. Otherwise it produces a row with ``error``
    set, and reading resumes at the next frame if one can be found. Empty files produce no records,
    null paths are skipped, and duplicate paths are read once.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_records(path: str) -> Iterator[dict]:
        for row in _read_file(path, max_record_bytes):
            if strict and "error" in row:
                raise WarcError(f"{path} at byte {row['offset']}: {row['error']}")
            yield row

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return _iter_batches(
            chain.from_iterable(map(read_records, paths)), arrow_schema
        )

    paths = files.select("path").dropna().distinct()
    return paths.repartition(max(files.count(), 1)).mapInArrow(read_partition, schema)
