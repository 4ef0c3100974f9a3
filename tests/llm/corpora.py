"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from deskledger.llm.queries import read_table

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "digest",
    "source",
    "result",
    "rank",
    "key_hash",
    "SCORE",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n ",
    "one",
    "ONE",
    "Two words, naïve İstanbul ẞ é \U0001f600\x00nul\x1cend",
    "日本語のテキストには空白がありません。" * 40,
    "a" * 5000,
    "ha " * 300,
    "12345 !!! ###",
]


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"x{rng.randrange(40)}"
        ] * rng.randrange(2)
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def create_pages_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def read_column_by_id(
    spark: SparkSession, data_dir: str, column: str, table: str = "documents"
) -> dict:
    return dict(read_table(spark, data_dir, table).select("doc_id", column).collect())


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' as `{name}`" for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(
    rows: list, replaced: tuple[str, ...] = ()
) -> None:
    for row in rows:
        assert [row[name] for name in CONFLICTING_COLUMNS if name not in replaced] == [
            "mine"
        ] * (len(CONFLICTING_COLUMNS) - len(replaced))
