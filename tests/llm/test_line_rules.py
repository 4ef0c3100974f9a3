from __future__ import annotations

import random

import pytest

from deskledger.llm import queries
from deskledger.llm.line_rules import clean_lines, line_rules, add_word_statistics
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    read_column_by_id,
    create_documents_df,
    add_conflicting_columns,
)

SENTENCE = "The committee met on Tuesday and agreed on a plan for the new building."
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic web page and spam lines, mapped to the rule each should violate (None if valid).
LINE_CASES = {
    SENTENCE: None,
    'She said, "Is that so?"': None,
    "It costs $5 & rises by 3% a year, as follows:": None,
    "これは文です。": None,
    f"{SENTENCE} {SENTENCE} Our privacy policy was also discussed at length": None,
    "": None,
    "Home | News | Sport | Weather.": "navigation",
    "Shop > Shoes > Boots": "navigation",
    "Read more...": "navigation",
    "© 2024 Example Ltd.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "BUY!! NOW!! CHEAP!!": "noisy_punctuation",
    "win$$$ big### today***.": "noisy_punctuation",
    "Latest stories": "no_punctuation",
    "words " * 60: "no_punctuation",
}


def test_removed_lines_record_first_violated_rule(spark):
    (row,) = clean_lines(create_documents_df(spark, ["\n".join(LINE_CASES)])).collect()
    assert row.removed_lines == [
        (i, rule) for i, rule in enumerate(LINE_CASES.values()) if rule
    ]
    assert row.clean_text == "\n".join(
        line for line, rule in LINE_CASES.items() if not rule
    )


def test_rejects_document_when_lost_share_exceeds_threshold(spark):
    texts = [f"{'x' * 69}.\n{'y' * 30}", f"{'x' * 68}.\n{'y' * 31}", "Menu"]
    rows = clean_lines(create_documents_df(spark, texts)).collect()
    assert [(row.lost_share, row.kept) for row in rows] == [
        (0.3, True),
        (0.31, False),
        (1, False),
    ]


def test_supports_custom_rules(spark):
    rules = {"digits": lambda line: line.rlike("[0-9]")}
    (row,) = clean_lines(
        create_documents_df(spark, ["a1\nb"]), rules, max_lost_share=1
    ).collect()
    assert (row.clean_text, row.removed_lines, row.kept) == ("b", [(0, "digits")], True)


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \n ",
        SENTENCE,
        SENTENCE,
        f"{SENTENCE}\n" * 30_000,
        "!" * 200_000,
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, texts, [1, 2, None, 4, 4, 5, 6])
    )
    rows = clean_lines(docs.selectExpr("*", "7 as kept")).collect()
    assert [row.kept for row in rows] == [False, False, False, True, True, True, False]
    assert [row.clean_text for row in rows] == ["", *texts[1:-1], ""]
    assert_conflicting_columns_preserved(rows)
    assert clean_lines(add_word_statistics(docs.limit(0))).collect() == []


def test_word_statistics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d a b c\n\n\na b c d a b c\n <a> \n <a> ",
        "a a a",
        "a a a a",
    ]
    rows = (
        add_word_statistics(create_documents_df(spark, texts))
        .select(*COUNT_COLUMNS)
        .collect()
    )
    assert rows == [brute_force.word_statistics(text) for text in texts]


def test_report_matches_brute_force_counts_and_quality_labels(spark, data_dir):
    texts = read_column_by_id(spark, data_dir, "text")
    labels = read_column_by_id(spark, data_dir, "quality", "labels")
    rows = queries.quality_verdicts(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(
            row[name] for name in COUNT_COLUMNS
        ) == brute_force.word_statistics(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    agreement = sum(row.kept == labels[row.doc_id] for row in eval_rows) / len(
        eval_rows
    )
    assert agreement == pytest.approx(1, abs=0.05)


def test_results_match_hand_labelled_lines(spark):
    rng = random.Random(1)
    line_pool = [*LINE_CASES, *[SENTENCE] * len(LINE_CASES)]
    lines_per_doc = [rng.choices(line_pool, k=rng.randint(1, 8)) for _ in range(500)]
    expected = []
    for lines in lines_per_doc:
        valid_lines = [line for line in lines if LINE_CASES[line] is None]
        is_kept = bool("".join(valid_lines).strip()) and 10 * len(
            "".join(valid_lines)
        ) >= 7 * len("".join(lines))
        expected.append(("\n".join(valid_lines), is_kept))
    cleaned_df = clean_lines(
        create_documents_df(spark, list(map("\n".join, lines_per_doc)))
    )
    assert cleaned_df.select("clean_text", "kept").collect() == expected
    assert 100 < sum(is_kept for _, is_kept in expected) < 400


def test_short_line_threshold_is_configurable(spark):
    banner_df = create_documents_df(spark, [f"We use cookies{' and more' * 20}."])
    assert clean_lines(banner_df).first().kept
    assert not clean_lines(banner_df, line_rules(short_chars=400)).first().kept
