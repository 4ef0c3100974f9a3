"""Tests for loading synthetic, deliberately malformed source files."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from deskledger.jobs import load
from deskledger.quality.schema import check_schema
from deskledger.sources import deliveries, footers
from deskledger.sources.schemas import SOURCES
from tests import builders as make
from tests.builders import at, data_files, day


@pytest.mark.parametrize("executors_can_open", [True, False])
def test_footers_distinguish_nanosecond_timestamps_from_integers(
    spark, tmp_path, configure, monkeypatch, executors_can_open
):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    configure("spark.sql.sources.binaryFile.maxLength", "16")
    if not executors_can_open:
        file_layouts = deliveries.file_layouts
        null_layout_exprs = ("path", "string(null) as layout")
        monkeypatch.setattr(
            deliveries,
            "file_layouts",
            lambda *args: file_layouts(*args).selectExpr(*null_layout_exprs),
        )
    source_dir = tmp_path / "100% landed" / "badge_taps"
    source_dir.mkdir(parents=True)
    nanos = [300 * 10**9, -1, 1748854800000000999, -(2**63) + 1]
    taps = make.arrow_table(
        "badge_taps", [make.tap("ann", at(0, "09:00"))] * len(nanos)
    )
    arrow_types = {
        "naive": pa.timestamp("ns"),
        "zoned": pa.timestamp("ns", "UTC"),
        "plain": pa.int64(),
    }
    for name, arrow_type in arrow_types.items():
        table = taps.drop_columns(["tap_ts_utc", *["direction"] * (name == "plain")])
        table = table.append_column("tap_ts_utc", pa.array(nanos, arrow_type))
        pq.write_table(table, source_dir / f"{name}.parquet")

    raw_dfs = deliveries.read_raw_source(spark, str(source_dir.parent), "badge_taps")
    timestamps = [
        datetime(1970, 1, 1, 0, 5),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    timestamps += [at(0, "09:00"), datetime(1677, 9, 21, 0, 12, 43, 145224)]
    values = [[row.tap_ts_utc for row in df.collect()] for df in raw_dfs]
    assert sorted(values, key=repr) == [nanos, timestamps, timestamps]
    assert check_schema(raw_dfs, SOURCES["badge_taps"]).first() == (
        "direction",
        "",
        4,
        False,
    )


def test_read_layout_reads_only_the_footer(tmp_path):
    pq.write_table(pa.table({"n": range(200_000)}), tmp_path / "large.parquet")
    data = (tmp_path / "large.parquet").read_bytes()
    read_lengths = []

    def read_at(length: int, offset: int) -> bytes:
        read_lengths.append(length)
        return data[offset : offset + length]

    assert "INT64" in footers.read_layout("large.parquet", len(data), read_at)
    assert len(read_lengths) == 2 and sum(read_lengths) < len(data) / 1000
    with pytest.raises(ValueError, match="cut.parquet is not a whole Parquet file"):
        footers.read_layout("cut.parquet", len(data) - 1, read_at)


def test_failed_or_killed_write_preserves_last_committed_version(spark, store):
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('disk full'), id) as id"
    )
    with pytest.raises(Exception, match="disk full"):
        store.publish("numbers", failing_df)
    assert not store.exists("numbers")

    store.publish("numbers", spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        store.publish("numbers", failing_df)
    assert [path.name for path in Path(store.path("numbers")).iterdir()] == [
        "version=1"
    ]

    # Simulate a process killed just before it commits a version.
    store.replace("numbers/version=2", spark.range(4))
    assert store.read("numbers").count() == 3
    store.publish("numbers", spark.range(5))
    assert store.read("numbers").count() == 5
