"""Corpus preprocessing pipeline: filter by language, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve their input columns. Each stage's output is checkpointed as Parquet
under ``spark.checkpoint.dir`` and read back, so a failure never recomputes an earlier stage.

Every stage accepts empty input. See each stage's operator for how it handles null and duplicate
ids, long texts and additional columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskledger.llm.bpe import encode_texts, get_tokenizer_path
from deskledger.llm.decontamination import find_contamination
from deskledger.llm.frames import (
    document_key,
    split_by_bloom_filter,
    sparse_lookup,
    stage_to_storage,
    unpack_row,
    pack_row,
)
from deskledger.llm.jaccard import jaccard_components
from deskledger.llm.language import fit_languages, has_letter, identify_languages
from deskledger.llm.line_chunks import remove_repeated_chunks
from deskledger.llm.queries import read_table
from deskledger.operators.joins import lookup


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is ambiguous or whose text is null or contains no letters.

    The model is trained on the documents with a ``lang`` label. If there are none, language
    identification is skipped and every text containing a letter is kept.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(has_letter())
    predictions = identify_languages(docs.select(pack_row(), "text"), model)
    return unpack_row(predictions.filter("not is_ambiguous"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop documents that become blank.

    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged.
    """
    deduped = remove_repeated_chunks(docs.select(pack_row(), "doc_id", "text"))
    is_changed = F.size("removed_lines") > 0
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(is_changed, length).otherwise(F.col("row.n_chars"))
    return unpack_row(
        deduped.filter(~is_changed | F.col("text").rlike("\\S")), **updates
    )


def _get_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the key (``doc``) and original ``text`` of each document that had lines removed."""
    current, previous = (
        df.select("doc_id", document_key().alias("doc"), "text")
        for df in (docs, originals)
    )
    changed = stage_to_storage(
        current.drop("text").join(previous.select("doc"), "doc", "left_anti"), "changed"
    )
    changed_docs = sparse_lookup(
        current, changed.select("doc").distinct(), "doc"
    ).dropDuplicates(["doc"])
    candidates = (
        split_by_bloom_filter(previous, changed, "doc_id")[0]
        .dropDuplicates(["doc"])
        .drop("doc")
    )
    is_line_subset = (
        F.size(F.array_except(F.split("cut", "\n"), F.split("text", "\n"))) == 0
    )
    matched = (
        changed_docs.withColumnRenamed("text", "cut")
        .join(candidates, "doc_id")
        .filter(is_line_subset)
    )
    return stage_to_storage(matched.select("doc", "text"), "uncut-texts")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each cluster.

    Line deduplication removes the lines that near duplicates share. A modified document is
    therefore compared using both its current text and its original from ``documents.parquet``,
    and must have the lowest id in both clusters. Only the current text is used if the id is null
    or the lines are not a subset of the original's. Null ids sort last, and ties on id are broken
    by hash. Texts without words are always kept; other identical rows are reduced to one.
    """
    keyed = docs.select(pack_row(), document_key().alias("doc"))
    original_texts = _get_original_texts(docs, read_table(spark, sf_dir, "documents"))
    versions = (
        keyed.select("doc", "row.text").union(original_texts).toDF("doc_id", "text")
    )
    keep_flags = (
        jaccard_components(versions, count_links=False)
        .filter("n_shingles > 0")
        .groupBy(F.col("doc_id").alias("doc"))
        .agg(
            F.expr("bool_and(component_id = doc_id) as stays"),
            F.count("*").alias("versions"),
        )
    )
    keep_flags = stage_to_storage(
        keep_flags.filter("not stays or versions > 1"), "verdicts"
    )
    candidates, unmatched = split_by_bloom_filter(keyed, keep_flags, "doc")
    candidates = lookup(candidates, keep_flags, ["doc"], "left")
    deduped = candidates.filter("stays is null").union(
        candidates.filter("stays").dropDuplicates(["doc"])
    )
    return unpack_row(unmatched.select("row").union(deduped.select("row")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% covered by word 13-grams from the benchmark.

    Null and empty texts have no words and are kept. Each row is evaluated on its own full text,
    so duplicate rows get the same result and null or duplicate ids have no effect.
    """
    return find_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    ).clean_documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize into ``doc_id``, ``n_tokens`` and ``ids``. Null and empty texts yield no tokens."""
    encoded = encode_texts(docs.select("doc_id", "text"), get_tokenizer_path())
    return encoded.selectExpr("doc_id", "bigint(size(ids)) as n_tokens", "ids")


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the folder's ``documents.parquet``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_to_storage(stage(spark, docs, sf_dir), name)
    return docs
