from __future__ import annotations

import hashlib
import random
from array import array
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from deskledger.llm import queries
from deskledger.llm.bpe import (
    CachedTokenizer,
    split_content_defined_chunks,
    decode_ids,
    encode_texts,
    get_tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "᠎",
    " ",
    "​",
    "́",
    "'s",
    "'",
]
EDGE_CASE_FRAGMENTS += [
    "e",
    "Σ",
    "İ",
    "7",
    "the",
    "!",
    "ᄀ",
    "ᅡ",
    "<|endoftext|>",
    "\U0001f600",
]


@cache
def codec(name: str) -> CachedTokenizer:
    return CachedTokenizer(get_tokenizer_path(name).read_text(encoding="utf-8"))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return codec(name).tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=40),
    st.integers(2, 12),
)
def test_chunked_encoding_matches_full_text_encoding(name, fragments, chunk_chars):
    text = "".join(fragments)
    chunks = split_content_defined_chunks(text, chunk_chars)
    assert "".join(chunks) == text
    stitched = codec(name).stitch(
        (chunk, codec(name).encode(chunk)) for chunk in chunks
    )
    assert array("i", stitched).tolist() == reference_token_ids(name, text)


def test_reencodes_chunk_with_mismatched_token_ids():
    tokenizer = codec(TOKENIZERS[0])
    chunks = [
        ("one tw", tokenizer.encode("one tw")),
        ("o three four", tokenizer.encode("stale ids")),
    ]
    assert tokenizer.stitch(chunks) == tokenizer.encode("one two three four")


def test_chunk_boundaries_are_stable_when_text_is_prepended():
    passage = generate_text(random.Random(1), 3000)
    chunks = split_content_defined_chunks(passage, 256)
    assert len(chunks) > 30 and set(chunks[2:]) <= set(
        split_content_defined_chunks(f"Before. {passage}", 256)
    )


def test_rejects_tokenizer_with_cross_word_merges():
    cross_word_tokenizer = Tokenizer(
        models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])
    )
    with pytest.raises(ValueError, match="from one word into the next"):
        CachedTokenizer(cross_word_tokenizer.to_str())


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encode_and_decode_match_reference_for_overlapping_long_and_edge_case_texts(
    spark, name
):
    rng = random.Random(2)
    passage = generate_text(rng, 500)
    texts = [
        f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}" for _ in range(3)
    ]
    texts += [
        generate_text(rng, 100_000, vocabulary=10**6),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(
            spark, texts, [0, 1, 2, 3] + [None, 4] * len(EDGE_CASE_TEXTS)
        )
    )
    encoded_df = encode_texts(docs_df, get_tokenizer_path(name), chunk_chars=128)
    rows = decode_ids(encoded_df, get_tokenizer_path(name)).collect()
    assert sorted((row.text for row in rows), key=repr) == sorted(texts, key=repr)
    for row in rows:
        assert row.ids == reference_token_ids(name, row.text)
        assert row.decoded == codec(name).tokenizer.decode(
            row.ids, skip_special_tokens=False
        )
        if row.doc_id in (0, 1, 2):
            assert row.n_chunks > row.n_shared_chunks >= row.n_chunks - 5 > 5
    assert_conflicting_columns_preserved(rows)


def test_encode_and_decode_handle_empty_input(spark):
    assert (
        encode_texts(create_documents_df(spark, []), get_tokenizer_path()).collect()
        == []
    )
    empty_ids_df = spark.sql(
        "select explode(array(cast(null as array<int>), array())) as ids"
    )
    assert [
        row.decoded for row in decode_ids(empty_ids_df, get_tokenizer_path()).collect()
    ] == ["", ""]


def test_token_digests_match_reference_tokenizer(spark, data_dir):
    expected = []
    for row in queries.read_table(spark, data_dir, "documents").collect():
        ids = reference_token_ids(TOKENIZERS[0], row.text)
        decoded = codec(TOKENIZERS[0]).tokenizer.decode(ids, skip_special_tokens=False)
        serialized_ids = " ".join(map(str, ids))
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (serialized_ids, decoded)
        )
        expected.append((row.doc_id, len(ids), *digests))
    rows = queries.token_digests(spark, data_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(expected)
