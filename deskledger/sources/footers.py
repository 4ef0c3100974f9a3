"""Helpers for reading schemas from Parquet footers without scanning row data."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

# A Parquet file ends with its footer, a four-byte footer length and these magic bytes.
_MAGIC = b"PAR1"
_TRAILER_BYTES = 8
# Logical type attributes that affect how values are interpreted.
_LOGICAL_TYPE_ATTRIBUTES = (
    "Type",
    "timeUnit",
    "isAdjustedToUTC",
    "bitWidth",
    "isSigned",
    "precision",
    "scale",
)


def read_layout(path: str, size: int, read_at: Callable[[int, int], bytes]) -> str:
    """Return column names and physical/logical types as JSON, using ``read_at(length, offset)``."""
    trailer = read_at(min(_TRAILER_BYTES, size), max(size - _TRAILER_BYTES, 0))
    length = int.from_bytes(trailer[:4], "little") + _TRAILER_BYTES
    if trailer[4:] != _MAGIC or length > size:
        raise ValueError(f"{path} is not a whole Parquet file")
    schema = pq.read_metadata(
        pa.BufferReader(_MAGIC + read_at(length, size - length))
    ).schema
    layout = {}
    for column in map(schema.column, range(len(schema))):
        logical_type = json.loads(column.logical_type.to_json())
        attrs = {
            key: logical_type[key]
            for key in _LOGICAL_TYPE_ATTRIBUTES
            if key in logical_type
        }
        layout[column.path] = {"physical": column.physical_type, **attrs}
    return json.dumps(layout, sort_keys=True)


def nanosecond_columns(layout: str) -> list[str]:
    """Return the names of nanosecond timestamp columns, which Spark can only read as longs."""
    return [
        name
        for name, column_type in json.loads(layout).items()
        if (column_type.get("Type"), column_type.get("timeUnit"))
        == ("Timestamp", "nanoseconds")
    ]


def describe_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map batches of ``path``, ``uri`` and ``length`` to ``path`` and ``layout`` on an executor.

    The layout is null if the file system is accessible to Spark but not to PyArrow.
    """
    fs_cache: dict[tuple, tuple[FileSystem, str] | None] = {}

    def get_layout(path: str, uri: str, length: int) -> str | None:
        parts = urlsplit(uri)
        fs_key, file_path = parts[:2], unquote(parts.path)
        try:
            if fs_key not in fs_cache:
                normalized_uri = (
                    f"s3{uri[3:]}" if parts.scheme in ("s3a", "s3n") else uri
                )
                fs, full_path = FileSystem.from_uri(normalized_uri)
                fs_cache[fs_key] = fs, full_path.removesuffix(file_path)
            if fs_cache[fs_key]:
                fs, bucket = fs_cache[fs_key]
                with fs.open_input_file(bucket + file_path) as file:
                    return read_layout(path, length, file.read_at)
        except (OSError, pa.ArrowException):
            fs_cache[fs_key] = None
        return None

    for batch in batches:
        layouts = [get_layout(**file_info) for file_info in batch.to_pylist()]
        yield pa.record_batch(
            {"path": batch["path"], "layout": pa.array(layouts, pa.string())}
        )
