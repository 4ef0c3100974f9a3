"""Tests for joins that avoid shuffling unmatched rows."""

from __future__ import annotations

from collections import Counter

import pytest

from deskledger.operators import joins


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("cells", [1, joins.FILTER_CELLS])
def test_sparse_lookup_matches_regular_join(spark, as_if_huge, monkeypatch, how, cells):
    monkeypatch.setattr(joins, "FILTER_CELLS", cells)
    df = spark.range(600).selectExpr(
        "nullif(id % 200, 3) a", "struct(nullif(id % 2, 0)) b", "id"
    )
    lookup_df = df.filter("id < 40").withColumnRenamed("id", "value")
    actual_df = joins.sparse_lookup(df, lookup_df, "ab", how, 1)
    expected_df = df.join(lookup_df, ["a", "b"], how)
    assert actual_df.columns == expected_df.columns
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_sparse_lookup_shuffles_few_unmatched_rows(spark, as_if_huge, monkeypatch):
    shuffled_row_counts = []

    def lookup_spy(df, *args, original_lookup=joins.lookup):
        shuffled_row_counts.append(df.count())
        return original_lookup(df, *args)

    monkeypatch.setattr(joins, "lookup", lookup_spy)
    df = spark.range(50_000)
    lookup_df = spark.range(0, 50_000, 100)
    assert joins.sparse_lookup(df, lookup_df, ["id"], "left_anti", 1).count() == 49_500
    assert 500 <= sum(shuffled_row_counts) < 510
