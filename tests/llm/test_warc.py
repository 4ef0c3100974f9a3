"""Tests for reading and writing WARC files, using synthetic pages and corrupt archives."""

from __future__ import annotations

import base64
import hashlib
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from deskledger.llm import queries
from deskledger.llm.warc import find_archives, read_archives, write_archives
from deskledger.llm.warc_format import WarcError, parse_record
from tests.llm.corpora import create_pages_df, add_conflicting_columns

RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nNote: folded\r\n  line\r\n"
    b"WARC-Date: 2024-05-01T10:00:00Z\r\nWARC-Target-URI: http://a.example/\r\n"
    b"WARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def build_skippable_frame(magic_variant: int, data: bytes) -> bytes:
    return struct.pack("<II", 0x184D2A50 + magic_variant, len(data)) + data


def test_parses_valid_record_into_fields_and_payload():
    fields, http_headers, payload = parse_record(RECORD)
    assert (fields["note"], http_headers, payload) == ("folded line", {}, b"hello")


@pytest.mark.parametrize(
    ("good", "bad", "message"),
    [
        (b"WARC/1.0", b"WARC/9.9", "version"),
        (b"Note: folded", b"no colon", "not a field"),
        (b"WARC-Target-URI", b"Other", "lacks warc-target-uri"),
        (b"Note", b"WARC-Type", "repeated"),
        (b"2024-05-01T10:00:00Z", b"yesterday", "warc-date"),
        (b"Length: 5", b"Length: 4", "content-length"),
        (b"Length: 5", b"Length: five", "content-length"),
        (b"hello\r\n\r\n", b"hello", "content-length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "content-length"),
        (b"hello", b"jello", "digest"),
    ],
    ids=range(10),
)
def test_rejects_malformed_record(good, bad, message):
    with pytest.raises(WarcError, match=message):
        parse_record(RECORD.replace(good, bad))


def test_reads_recoverable_records_from_external_and_corrupt_archives(spark, tmp_path):
    dictionary = zstandard.train_dictionary(
        1024, [RECORD + b"%d" % n for n in range(200)]
    )
    frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress(RECORD)
    dict_frame = build_skippable_frame(13, dictionary.as_bytes())
    unsized_compressor = zstandard.ZstdCompressor(write_content_size=False)
    archives = {
        "plain dictionary": (
            dict_frame + frame + build_skippable_frame(0, b"index") + frame,
            [None, None],
        ),
        "packed": (
            build_skippable_frame(13, zstandard.compress(dictionary.as_bytes()))
            + frame,
            [None],
        ),
        "none": (unsized_compressor.compress(RECORD), [None]),
        "empty": (b"", []),
        "lost dictionary": (frame, ["cannot be decoded"]),
        "checksum": (
            dict_frame + frame[:-4] + b"oops" + frame,
            ["cannot be decoded", None],
        ),
        "huge": (
            dict_frame + zstandard.compress(bytes(10**6)) + frame,
            ["more than", None],
        ),
        "cut": (dict_frame + frame + frame[:-9], [None, "ends inside"]),
        "junk": (dict_frame + frame + b"junk" + frame, [None, "no Zstandard frame"]),
    }
    for name, (data, _) in archives.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(data)
    files = find_archives(spark, str(tmp_path))
    rows = (
        read_archives(files, strict=False, max_record_bytes=10**4)
        .orderBy("offset")
        .collect()
    )
    for name, (_, expected_errors) in archives.items():
        archive_rows = [
            row
            for row in rows
            if row.path.endswith(f"/{name.replace(' ', '%20')}.warc.zst")
        ]
        for row, error in zip(archive_rows, expected_errors, strict=True):
            assert (
                error in row.error
                if error
                else (row.payload, row.error) == (b"hello", None)
            )
    with pytest.raises(PythonException, match="cut.warc.zst at byte"):
        read_archives(files.filter("path like '%cut.warc.zst'")).collect()


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_page = "<p>é</p>" * 400_000
    warc_like_page = "a\r\n\r\nWARC/1.1\r\n\x00"
    rows = [(7, "http://a.example/7", "same"), (3, "http://a.example/3", "same")]
    rows += [(None, "u", "same"), (1, None, None), (2, "", "")]
    rows += [(4, "http://a.example/x y\r\nWARC-Type: z", warc_like_page)]
    rows += [(5, "http://a.example/5", long_page)] * 2
    output_dir = str(tmp_path / "my archives")
    files = write_archives(
        add_conflicting_columns(create_pages_df(spark, rows)), output_dir
    )
    records = read_archives(files.union(files)).collect()
    summary = [
        (
            row.fields.get("page-id", ""),
            row.fields.get("refers-to-page-id"),
            row.payload.decode(),
        )
        for row in records
    ]
    assert sorted(summary) == [
        ("", "3", ""),
        ("1", None, ""),
        ("2", "1", ""),
        ("3", None, "same"),
        ("4", None, warc_like_page),
        *[("5", None, long_page)] * 2,
        ("7", "3", ""),
    ]
    targets = {
        row.fields["warc-record-id"]: row.fields.get("warc-refers-to")
        for row in records
    }
    assert [targets[target] for target in targets.values() if target] == [None] * 3
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark, rows), output_dir)


def test_records_support_random_access_by_offset(spark, tmp_path):
    rows = [(page_id, f"http://a.example/{page_id}", "same") for page_id in range(3)]
    files = write_archives(
        create_pages_df(spark, rows).coalesce(1),
        str(tmp_path / "a"),
        min_revisit_bytes=5,
    )
    *_, last_row = read_archives(files).collect()
    data = Path(last_row.path.removeprefix("file:")).read_bytes()
    magic, size = struct.unpack("<II", data[:8])
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    record = zstandard.ZstdDecompressor(dictionary).decompress(
        data[last_row.offset :][: last_row.length]
    )
    assert (
        magic == 0x184D2A5D
        and b"Page-ID: 2" in record
        and record.endswith(b"same\r\n\r\n")
    )


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        read_archives(
            write_archives(create_pages_df(spark, []), str(tmp_path / "none"))
        ).collect()
        == []
    )


def test_report_matches_expected_payload_metadata(spark, data_dir):
    expected, first_id_by_payload = [], {}
    for page in (
        queries.read_table(spark, data_dir, "pages").orderBy("page_id").collect()
    ):
        payload = page.html.encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page.page_id)
        expected.append((page.page_id, len(payload), digest, *type_and_ref))
    assert sorted(queries.archived_pages(spark, data_dir).collect()) == expected
