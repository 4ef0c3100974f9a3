from __future__ import annotations

import pytest

from deskledger.llm import frames
from deskledger.llm.frames import split_by_bloom_filter, sparse_lookup


def test_bloom_filter_split_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(20_000), spark.range(0, 20_000, 100), "id"
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert set(range(0, 20_000, 100)) <= candidate_ids and len(candidate_ids) < 205
    assert unmatched_df.count() == 20_000 - len(candidate_ids)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_sparse_lookup_matches_join_when_bloom_filter_is_saturated(
    spark, monkeypatch, how
):
    monkeypatch.setattr(frames, "BITMAP_CELLS", 1)
    df = spark.range(300).selectExpr("nullif(id % 150, 7) as key", "id")
    lookup_df = spark.range(0, 200, 4).selectExpr("id as key", "-id as value")
    actual = sparse_lookup(df, lookup_df, "key", how).orderBy("id").collect()
    assert actual == df.join(lookup_df, "key", how).orderBy("id").collect()
