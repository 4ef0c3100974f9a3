"""Serialize and parse WARC records and their Zstandard frames in a ``.warc.zst`` file."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic numbers from RFC 8878, plus the dictionary frame's from the WARC Zstandard format.
_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
MAX_DICTIONARY_BYTES = 1 << 23

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_FIELD = re.compile(r"([!#-'*+\-.0-9A-Z^-z|~]+):(.*)", re.DOTALL)
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
# Fields required by ISO 28500 for all records and for specific record types.
_REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_REQUIRED_FIELDS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}


class WarcError(ValueError):
    """Raised when an archive or one of its records is malformed."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields set to None and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([_VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_header_fields(lines: list[str]) -> Iterator[tuple[str, str] | None]:
    for line in lines:
        match = _FIELD.fullmatch(line)
        yield match and (match[1].lower(), match[2].strip(" \t"))


def _split_header_lines(header: bytes) -> list[str]:
    return re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")


def _check_digest(fields: dict[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256"):
        digest = hashlib.new(algorithm, data).digest()
        base32 = base64.b32encode(digest).decode().lower()
        if expected.rstrip("=") not in (digest.hex(), base32.rstrip("=")):
            raise WarcError(f"{name} does not match the content")


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Validate a record and return its fields, HTTP headers and payload. Keys are lowercased."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = _split_header_lines(header)
    if version not in _VERSIONS:
        raise WarcError("the record does not begin with a WARC version")
    parsed = list(_parse_header_fields(lines))
    if None in parsed:
        raise WarcError("a header line is not a field")
    fields = dict(parsed)
    required = (
        *_REQUIRED_FIELDS,
        *_REQUIRED_FIELDS_BY_TYPE.get(fields.get("warc-type"), ()),
    )
    if missing := [name for name in required if not fields.get(name)]:
        raise WarcError(f"the record lacks {', '.join(missing)}")
    if len(fields) < len(parsed) and sum(name in required for name, _ in parsed) > len(
        required
    ):
        raise WarcError("a mandatory field is repeated")
    if not _DATE.fullmatch(fields["warc-date"]):
        raise WarcError("warc-date is not a UTC time")
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or fields["content-length"].lstrip("0") != str(
        len(block) or ""
    ):
        raise WarcError("content-length is not the length of the block in this frame")
    _check_digest(fields, "warc-block-digest", block)

    http_headers, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        raw_headers, _, payload = block.partition(_BLANK_LINE)
        http_headers = dict(
            filter(None, _parse_header_fields(_split_header_lines(raw_headers)[1:]))
        )
    has_raw_payload = (
        fields["warc-type"] != "revisit" and "transfer-encoding" not in http_headers
    )
    if (
        has_raw_payload
        and "warc-truncated" not in fields
        and "warc-segment-number" not in fields
    ):
        _check_digest(fields, "warc-payload-digest", payload)
    return fields, http_headers, payload


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the skippable frame containing an archive's compressed dictionary."""
    compressed = zstandard.compress(dictionary.as_bytes())
    return struct.pack("<II", _DICTIONARY_MAGIC, len(compressed)) + compressed


class FrameReader:
    """Streaming archive reader that keeps one frame in memory at a time.

    Frame boundaries come from block headers alone, so corrupt or oversized content does not prevent
    reading later frames. ``offset`` is the byte offset of the current frame.
    """

    def __init__(self, stream: BinaryIO, max_record_bytes: int):
        self.offset = 0
        self._stream = stream
        self._limit = max_record_bytes
        self._position = 0
        self._decompressor = zstandard.ZstdDecompressor()

    def _take(self, size: int) -> bytes:
        data = self._stream.read(size)
        self._position += len(data)
        if len(data) < size:
            raise WarcError("the archive ends inside a frame")
        return data

    def _skippable(self, magic: int) -> None:
        size = int.from_bytes(self._take(4), "little")
        if magic != _DICTIONARY_MAGIC or self.offset > 0:
            for bytes_skipped in range(0, size, MAX_DICTIONARY_BYTES):
                self._take(min(size - bytes_skipped, MAX_DICTIONARY_BYTES))
            return
        if size > MAX_DICTIONARY_BYTES:
            raise WarcError("the dictionary is too large")
        data = self._take(size)
        if int.from_bytes(data[:4], "little") == _FRAME_MAGIC:
            data = self._inflate(data, MAX_DICTIONARY_BYTES)
        try:
            self._decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(data)
            )
        except zstandard.ZstdError as error:
            raise WarcError(f"the dictionary is damaged: {error}") from error

    def _frame(self, magic: bytes) -> bytes | None:
        prefix = magic + self._take(1)
        parts = [prefix, self._take(zstandard.frame_header_size(prefix) - len(prefix))]
        is_last = False
        while not is_last:
            block_header = self._take(3)
            header_bits = int.from_bytes(block_header, "little")
            is_last = header_bits & 1
            is_rle = header_bits >> 1 & 3 == 1
            parts += [block_header, self._take(1 if is_rle else header_bits >> 3)]
            if self._position - self.offset > 2 * self._limit:
                parts.clear()
        has_checksum = prefix[4] & 4
        checksum = self._take(4 if has_checksum else 0)
        return b"".join([*parts, checksum]) if parts else None

    def _inflate(self, frame: bytes | None, max_bytes: int) -> bytes:
        try:
            if frame is None or zstandard.frame_content_size(frame) > max_bytes:
                raise WarcError(f"the frame holds more than {max_bytes} bytes")
            return self._decompressor.decompress(frame, max_output_size=max_bytes)
        except zstandard.ZstdError as error:
            raise WarcError(f"the frame cannot be decoded: {error}") from error

    def decode(self, frame: bytes | None) -> bytes:
        return self._inflate(frame, self._limit)

    def __iter__(self) -> Iterator[tuple[bytes | None, int]]:
        """Yield each record's frame, to pass to :meth:`decode`, and its compressed length."""
        while magic_bytes := self._stream.read(4):
            self.offset = self._position
            self._position += len(magic_bytes)
            magic = int.from_bytes(magic_bytes, "little")
            if magic in _SKIPPABLE_MAGICS:
                self._skippable(magic)
            elif magic == _FRAME_MAGIC:
                yield self._frame(magic_bytes), self._position - self.offset
            else:
                raise WarcError("no Zstandard frame begins here")
