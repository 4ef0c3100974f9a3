from __future__ import annotations

import random

import pytest

from deskledger.llm import jaccard, queries
from deskledger.llm.frames import stage_to_storage
from deskledger.llm.jaccard import drop_near_duplicates, jaccard_components
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    read_column_by_id,
    create_documents_df,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)


def generate_mixed_corpus() -> list:
    """Generate a dense cluster, a chain, shared boilerplate, threshold ties, duplicates and edge cases."""
    rng = random.Random(7)
    base = generate_text(rng, 80)
    chain_text = generate_text(rng, 60)
    boilerplate = generate_text(rng, 30)
    texts = [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(120)]
    for _ in range(25):
        texts.append(chain_text := apply_random_edits(rng, chain_text, 2))
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(12))}" for _ in range(40)
    ]
    texts += [generate_text(rng, rng.randrange(12), vocabulary=2) for _ in range(60)]
    letters = "a b c d e f g h i j k l".split()
    texts += [" ".join(letters[:count]) for count in (4, 7, 8, 10, 12)]
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base.upper(),
        base.replace(" ", "\t\n"),
    ]


@pytest.mark.parametrize(("threshold", "width"), [("0.75", 5), ("0.4", 2)])
def test_finds_all_links_when_groups_span_many_tiles(
    spark, monkeypatch, threshold, width
):
    monkeypatch.setattr(jaccard, "TOKENS_PER_BLOCK", 512)
    monkeypatch.setattr(jaccard, "TEXTS_PER_BLOCK", 8)
    texts = generate_mixed_corpus()
    rows = jaccard_components(
        create_documents_df(spark, texts), float(threshold), width
    ).collect()
    assert sorted(rows) == brute_force.jaccard_components(
        dict(enumerate(texts)), threshold, width
    )


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Set the block size to eight texts and record the row count of each tiles DataFrame."""
    monkeypatch.setattr(jaccard, "TEXTS_PER_BLOCK", 8)
    monkeypatch.setattr(jaccard, "CROWDED_BLOCKS", 3)
    row_counts, original_tiles = [], jaccard._tiles

    def tiles_spy(shingle_sets, tile_assignments):
        tiles_df = stage_to_storage(
            original_tiles(shingle_sets, tile_assignments), "tiles"
        )
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    return row_counts


def test_template_variants_are_joined_once(spark, tile_rows):
    rng = random.Random(3)
    similar_template, bridged_template, unlinked_template = (
        generate_text(rng, 44) for _ in range(3)
    )
    texts = [f"{similar_template} id{i % 90}" for i in range(100)]
    # Variants with eight unique words match the bare template but not each other.
    for template in (bridged_template, unlinked_template):
        texts += [
            f"{template} {generate_text(rng, 8, vocabulary=10**9)}" for _ in range(100)
        ]
    texts.append(bridged_template)
    rows = jaccard_components(create_documents_df(spark, texts)).collect()
    assert sorted(rows) == brute_force.jaccard_components(dict(enumerate(texts)))
    assert len({row.component_id for row in rows}) == 102 and tile_rows == [2]


def test_components_without_link_counts_are_exact_and_avoid_all_pairs_comparison(
    spark, tile_rows
):
    rng = random.Random(4)
    base = generate_text(rng, 150)
    dense_cluster = [apply_random_edits(rng, base, 2) for _ in range(1200)]
    texts = (
        dense_cluster
        + [apply_random_edits(rng, base, edits) for edits in range(6, 16)]
        + generate_mixed_corpus()
    )
    rows = jaccard_components(
        create_documents_df(spark, texts), count_links=False
    ).collect()
    expected = brute_force.jaccard_components(dict(enumerate(texts)))
    assert sorted(rows) == [row[:3] for row in expected]
    rows_for_all_pairs = len(set(dense_cluster)) ** 2 / jaccard.TEXTS_PER_BLOCK
    assert len(tile_rows) == 2 and sum(tile_rows) < rows_for_all_pairs / 4


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    rng = random.Random(1)
    long_text, short_text, other_text, null_id_text = generate_text(rng, 300_000), *(
        generate_text(rng, 60) for _ in range(3)
    )
    input_rows = [
        (2, long_text),
        (1, apply_random_edits(rng, long_text, 50)),
        (None, short_text),
        (3, short_text),
        (3, short_text),
    ]
    input_rows += [
        (3, other_text),
        (None, null_id_text),
        (None, null_id_text),
        (4, None),
        (4, None),
        (5, ""),
    ]
    ids, texts = map(list, zip(*input_rows, strict=True))
    rows = drop_near_duplicates(
        add_conflicting_columns(create_documents_df(spark, texts, ids))
    ).collect()
    expected = [
        input_rows[1],
        (3, short_text),
        (3, other_text),
        (None, null_id_text),
        (4, None),
        (4, None),
        (5, ""),
    ]
    assert sorted((row[:2] for row in rows), key=repr) == sorted(expected, key=repr)
    assert_conflicting_columns_preserved(rows)


def test_empty_input_has_no_components(spark):
    assert jaccard_components(create_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, data_dir):
    texts = read_column_by_id(spark, data_dir, "text")
    expected = brute_force.jaccard_components(texts)
    rows = sorted(queries.near_duplicate_groups(spark, data_dir).collect())
    assert rows == [row[:3] for row in expected]
    docs = queries.read_table(spark, data_dir, "documents")
    assert sorted(jaccard_components(docs).collect()) == expected
