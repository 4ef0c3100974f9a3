from __future__ import annotations

import random

import numpy as np
import pytest

from deskledger.llm import minhash, queries
from deskledger.llm.batches import list_array
from deskledger.llm.duckdb_sql import load_sql
from deskledger.llm.frames import stage_to_storage
from deskledger.llm.minhash import BandingConfig, minhash_components
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_jaccard import generate_mixed_corpus


def reference_near_duplicates(
    texts: list, threshold: str = "0.8", width: int = 4
) -> list[tuple]:
    rows = brute_force.jaccard_components(dict(enumerate(texts)), threshold, width)
    return [
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for doc_id, n_shingles, component_id, _ in rows
    ]


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Set the block size to eight texts and record the row count of each tiles DataFrame."""
    monkeypatch.setattr(minhash, "TEXTS_PER_BLOCK", 8)
    row_counts, original_links = [], minhash._links

    def links_spy(tiles_df, *args):
        tiles_df = stage_to_storage(tiles_df, "tiles")
        row_counts.append(tiles_df.count())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(minhash, "_links", links_spy)
    return row_counts


@pytest.mark.parametrize(
    ("threshold", "width", "banding"),
    [("0.8", 4, BandingConfig()), ("0.4", 2, BandingConfig(30, 1))],
)
def test_groups_spanning_many_blocks_match_brute_force(
    spark, tile_rows, threshold, width, banding
):
    texts = generate_mixed_corpus()
    rows = minhash_components(
        create_documents_df(spark, texts), float(threshold), width, banding
    ).collect()
    assert sorted(rows) == reference_near_duplicates(texts, threshold, width)
    assert len(tile_rows) == 2


def test_tile_rows_per_text_are_bounded_for_large_groups_and_shared_passages(
    spark, tile_rows
):
    rng = random.Random(4)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 90)
    texts = [apply_random_edits(rng, base, 2) for _ in range(700)]
    texts += [apply_random_edits(rng, base, edits) for edits in range(6, 16)]
    texts += [f"{passage} {generate_text(rng, 30)}" for _ in range(700)]
    rows = minhash_components(create_documents_df(spark, texts), 0.8, 4).collect()
    assert sorted(rows) == reference_near_duplicates(texts)
    assert sum(tile_rows) < 4 * len(texts)


def test_links_only_texts_sharing_an_lsh_bucket(spark):
    rng = random.Random(6)
    texts = [generate_text(rng, 60) for _ in range(200)]
    texts += [f"{text} {generate_text(rng, 10)}" for text in texts]
    low_recall_banding = BandingConfig(half_keys=1, minhashes=2)
    n_dropped = (
        minhash_components(
            create_documents_df(spark, texts), 0.8, 4, low_recall_banding
        )
        .filter("not kept")
        .count()
    )
    assert n_dropped == pytest.approx(
        200 * (1 - low_recall_banding.miss_chance(57 / 67)), abs=25
    )


@pytest.mark.parametrize("common", [20, 50, 80])
def test_observed_miss_rate_matches_banding_probability(common):
    n_pairs = 20_000
    set_size = (100 + common) // 2
    banding = BandingConfig()
    shingles = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, (n_pairs, 100))
    left_keys, right_keys = (
        np.array(
            banding.halves(list_array([set_size] * n_pairs, subset.ravel())).flatten()
        )
        for subset in (shingles[:, :set_size], shingles[:, -set_size:])
    )
    missed = ~(left_keys == right_keys).reshape(n_pairs, 2, -1).any(axis=2).all(axis=1)
    miss_prob = banding.miss_chance(common / 100)
    assert (
        abs(missed.mean() - miss_prob)
        <= 4 * (miss_prob * (1 - miss_prob) / n_pairs) ** 0.5
    )


def test_returns_one_result_per_edge_case_row(spark, as_if_huge):
    rng = random.Random(1)
    long_text = generate_text(rng, 300_003)
    short_text = generate_text(rng, 23)
    null_id_text = generate_text(rng, 13)
    input_rows = [
        (2, long_text),
        (1, f"{long_text} end"),
        (None, short_text),
        (3, short_text),
        (3, short_text),
    ]
    input_rows += [
        (3, "Few words"),
        (7, "few\twords"),
        (None, null_id_text),
        (4, None),
        (4, None),
        (5, " "),
    ]
    ids, texts = map(list, zip(*input_rows, strict=True))
    docs = add_conflicting_columns(create_documents_df(spark, texts, ids)).selectExpr(
        "*", "0 as kept", "0 as node"
    )
    expected = [(2, 300_000, 1, False), (1, 300_001, 1, True), (None, 20, 3, False)]
    expected += [(3, 20, 3, True)] * 2 + [
        (3, 1, 3, True),
        (7, 1, 3, False),
        (None, 10, None, True),
    ]
    expected += [(4, 0, 4, True)] * 2 + [(5, 0, 5, True)]
    rows = map(tuple, minhash_components(docs, 0.8, 4).collect())
    assert sorted(rows, key=repr) == sorted(expected, key=repr)


def test_empty_input_has_no_components(spark):
    assert minhash_components(create_documents_df(spark, [])).collect() == []


def test_report_matches_duckdb_query(spark, data_dir, duck):
    assert_same_rows(
        queries.minhash_groups(spark, data_dir), duck.sql(load_sql("minhash_groups"))
    )
