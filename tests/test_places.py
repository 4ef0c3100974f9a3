from __future__ import annotations

import pytest

from deskledger.operators import places
from deskledger.operators.places import FloorIndex


@pytest.fixture
def floors(spark):
    workplace_expr = "concat(element_at(array('W', 'w', 'É', ''), int(id % 4) + 1), id % 37) workplace_code"
    return spark.range(3000).selectExpr(workplace_expr, "id % 13 - 2 as floor")


def test_place_ids_preserve_floor_order_and_round_trip(spark, floors, as_if_huge):
    floor_index = FloorIndex.of(floors)
    encoded_df = floor_index.numbered(floors)
    place_ids = [row.place for row in sorted(set(encoded_df.collect()))]
    assert (
        place_ids == sorted(set(place_ids)) and place_ids[-1] < 1 << places.PLACE_BITS
    )
    decoded_rows = floor_index.named(encoded_df, "code", "level").collect()
    assert len(decoded_rows) == 3000 and all(row[:2] == row[2:] for row in decoded_rows)
    assert floor_index.named(
        spark.sql("select bigint(null) place"), "a", "b"
    ).collect() == [(None, None)]


def test_floor_index_accepts_empty_input_and_rejects_id_overflow(floors, monkeypatch):
    monkeypatch.setattr(places, "PLACE_BITS", 8)
    assert FloorIndex.of(floors.filter("floor > 99")).rows.collect() == []
    with pytest.raises(ValueError, match="too many floors"):
        FloorIndex.of(floors)
