from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deskledger.llm import infilling, queries
from deskledger.llm.duckdb_sql import load_sql
from deskledger.llm.infilling import InfillingConfig, fill_in_middle, restore_text
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    add_conflicting_columns,
)

RESULT_COLUMNS = ["n_units", "form", "prefix_chars", "middle_chars", "output"]


def line_by_line(key: int | None, text: str | None) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    start, end = sorted(draw % (len(lines) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (lines[:start], lines[start:end], lines[end:])
    )
    form = "spm" if draws[3] % 100 < 50 else "psm"
    context = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return len(lines), form, len(prefix), len(middle), f"{context}<M>{middle}"


def run_fill_in_middle(docs, config=infilling.DEFAULT_INFILLING_CONFIG) -> list:
    restored = restore_text(F.col("output"), F.col("form"), config)
    return fill_in_middle(docs, config).withColumn("restored", restored).collect()


def test_splits_match_reference_and_texts_round_trip(spark):
    rng = random.Random(5)
    fragments = [
        "\n",
        "\n",
        "\r\n",
        "é",
        "\U0001f600",
        "<",
        "P>",
        "<S",
        "M",
        ">",
        "ab",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a\n" * 1_000_000,
        "no line end " * 500_000,
        "x\ny",
        "x\ny",
        "x\ny\n",
    ]
    ids = [*range(-5, len(texts) - 8), 1, 1, None]
    rows = run_fill_in_middle(create_documents_df(spark, texts, ids))
    expected = list(map(line_by_line, ids, texts))
    assert [tuple(row[name] for name in RESULT_COLUMNS) for row in rows] == expected
    assert [row.restored for row in rows] == [text or "" for text in texts]
    assert {row.form for row in rows} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("run", [1, 3])
def test_splits_are_independent_of_units_per_run(spark, monkeypatch, run):
    monkeypatch.setattr(infilling, "UNITS_PER_RUN", run)
    texts = ["line\n" * count + tail for count in range(12) for tail in ("", "open")]
    rows = run_fill_in_middle(create_documents_df(spark, texts))
    expected = [line_by_line(*row) for row in enumerate(texts)]
    assert [tuple(row[name] for name in RESULT_COLUMNS) for row in rows] == expected


def test_handles_text_with_eight_million_lines(spark):
    docs = spark.range(1).selectExpr(
        "id as doc_id", "repeat('\\n', int(id) + 8000000) as text"
    )
    (row,) = run_fill_in_middle(docs)
    assert tuple(row[name] for name in RESULT_COLUMNS) == line_by_line(0, row.text)


def test_rates_units_and_sentinels_are_configurable(spark):
    config = InfillingConfig(
        infilling.WORD, 1, percent=60, spm_percent=25, sentinels=("[a]", "[b]", "[c]")
    )
    rows = run_fill_in_middle(
        create_documents_df(spark, [" one <P> three"] * 4000), config
    )
    assert all(row.restored == row.text and row.n_units == 4 for row in rows)
    assert {row.prefix_chars for row in rows} == {None, 0, 1, 5, 9, 14}
    expected = {"plain": 1600, "psm": 1800, "spm": 600}
    assert Counter(row.form for row in rows) == pytest.approx(expected, rel=0.1)


def test_grapheme_unit_keeps_combining_marks_with_base_character(spark):
    rows = run_fill_in_middle(
        create_documents_df(spark, ["éä"] * 50), InfillingConfig(infilling.GRAPHEME)
    )
    assert {row.prefix_chars for row in rows} == {0, 2, 4}


def test_text_not_fully_matched_by_unit_pattern_stays_plain(spark):
    (row,) = run_fill_in_middle(
        create_documents_df(spark, ["a" * 100_000 + "!"]), InfillingConfig("a+|aa")
    )
    assert (row.n_units, row.form, row.output) == (None, "plain", row.text)


@pytest.mark.parametrize(
    "choice",
    [
        {"unit": "a*"},
        {"percent": 101},
        {"sentinels": ("<P>", "<P>", "<M>")},
        {"sentinels": ("|P|", "|S|", "|M|")},
    ],
)
def test_rejects_invalid_config(choice):
    with pytest.raises(ValueError):
        InfillingConfig(**choice)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = add_conflicting_columns(create_documents_df(spark, ["a\nb"])).selectExpr(
        "*", "1 as form", "2 as OUTPUT"
    )
    rows = run_fill_in_middle(docs)
    assert_conflicting_columns_preserved(rows)
    assert rows[0].restored == "a\nb" and run_fill_in_middle(docs.limit(0)) == []


def test_report_matches_duckdb_query(spark, data_dir, duck):
    assert_same_rows(
        queries.infilled_texts(spark, data_dir), duck.sql(load_sql("infilled_texts"))
    )
