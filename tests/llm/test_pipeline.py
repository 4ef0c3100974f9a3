from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from deskledger.llm.bpe import get_tokenizer_path
from deskledger.llm.frames import stage_to_storage
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_language import generate_language_text

SCHEMA = "doc_id long, text string, lang string, n_chars long"


@pytest.fixture
def question(spark, tmp_path) -> str:
    text = generate_language_text(random.Random(0), "aa", 20)
    benchmark_df = spark.createDataFrame([(1, text)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return text


def test_each_stage_drops_only_expected_rows(spark, tmp_path, question):
    rng = random.Random(1)
    paragraph = generate_language_text(rng, "aa", 60)
    unique_line = generate_language_text(rng, "aa", 20)
    short_text = generate_language_text(rng, "bb", 45)
    texts = {
        1: ("aa", paragraph),
        2: ("aa", paragraph),
        3: ("aa", f"{unique_line}\n{paragraph}"),
        4: ("bb", short_text),
        5: ("bb", f"{short_text} brolo"),
        6: ("aa", f"{generate_language_text(rng, 'aa', 25)} {question}"),
        7: ("aa", None),
        8: ("bb", "12345"),
        9: (None, generate_language_text(rng, "bb", 100_000)),
        None: ("bb", generate_language_text(rng, "bb", 30)),
    }
    rows = [
        (doc_id, text, lang, text and len(text))
        for doc_id, (lang, text) in texts.items()
    ]
    docs = add_conflicting_columns(spark.createDataFrame([*rows, rows[3]], SCHEMA))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected_dtypes = docs.dtypes
    remaining_ids = [*texts, 4]
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, ([7, 8], [2], [4, 5], [6]), strict=True
    ):
        docs = stage_to_storage(stage(spark, docs, str(tmp_path)), name)
        output_rows = docs.collect()
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert sorted((row.doc_id for row in output_rows), key=repr) == sorted(
            remaining_ids, key=repr
        ), name
        assert docs.dtypes == expected_dtypes and all(
            row.n_chars == len(row.text) for row in output_rows
        )
        assert_conflicting_columns_preserved(output_rows)

    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    expected_texts = {
        doc_id: unique_line if doc_id == 3 else texts[doc_id][1]
        for doc_id in remaining_ids
    }
    encoded_rows = encode(spark, docs, str(tmp_path)).collect()
    assert {row.doc_id: row.ids for row in encoded_rows} == {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in expected_texts.items()
    }


def test_drops_near_duplicates_after_shared_lines_are_removed(spark, tmp_path):
    rng = random.Random(2)
    lines = [generate_text(rng, 60) for _ in range(6)]
    near_duplicates = [[*lines[:i], f"{lines[i]} too", *lines[i + 1 :]] for i in (0, 3)]
    partial_overlap = [*lines[:2], generate_text(rng, 200)]
    replacement_text = generate_text(rng, 60)
    texts = [
        "\n".join(doc_lines)
        for doc_lines in (lines, *near_duplicates, partial_overlap, lines)
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    docs = create_documents_df(spark, [*texts[:4], replacement_text])
    line_deduped_df = stage_to_storage(
        corpus_pipeline.cut_repeated_lines(spark, docs, str(tmp_path)), "cut"
    )
    assert [
        row.text.count("\n") for row in line_deduped_df.orderBy("doc_id").collect()
    ] == [5, 0, 0, 0, 0]
    deduped_df = corpus_pipeline.keep_one_of_each_group(
        spark, line_deduped_df, str(tmp_path)
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 3, 4]


def test_pipeline_handles_empty_corpus(spark, tmp_path, question):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.collect()) == (["doc_id", "n_tokens", "ids"], [])
