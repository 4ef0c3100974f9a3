"""Predefined reports that run each operator on a full table and summarize its output.

Each takes ``(spark, data_dir)``, where the directory contains ``documents.parquet``,
``pages.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskledger.llm.bpe import encode_texts, get_tokenizer_path
from deskledger.llm.collocations import mine_collocations
from deskledger.llm.decontamination import find_contamination
from deskledger.llm.infilling import fill_in_middle, restore_text
from deskledger.llm.jaccard import jaccard_components
from deskledger.llm.language import fit_languages, identify_languages
from deskledger.llm.licenses import scan_licenses
from deskledger.llm.line_chunks import remove_repeated_chunks
from deskledger.llm.line_rules import clean_lines, add_word_statistics
from deskledger.llm.minhash import minhash_components
from deskledger.llm.page_diff import extract_main_text
from deskledger.llm.sharding import shuffle_into_shards
from deskledger.llm.warc import read_archives, write_archives
from deskledger.runtime import scratch_dir

SHARDS = 16
MIN_WORDS = 50
# License names whose exact matches are reported separately from other findings.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _concat_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and diff statistics against its nearest neighbour."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) as n_chars",
        "partner_url",
        "n_shared_lines",
        "n_deleted_lines",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents pass line cleaning and are neither too short nor too repetitive."""
    base_failed = f"n_words < {MIN_WORDS} or 2 * n_repeat_words > n_words"
    return clean_lines(add_word_statistics(_read_texts(spark, data_dir))).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{base_failed} as base_failed",
        f"kept and not ({base_failed}) as kept",
        "bigint(size(removed_lines)) as n_removed_lines",
        "lost_share",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_components(_read_texts(spark, data_dir), count_links=False)


def shard_assignments(
    spark: SparkSession, data_dir: str, partitions: int = 256
) -> DataFrame:
    """Return each document's position after a uniform shuffle into 16 shards of equal row count.

    The full texts are shuffled, and their sizes and checksums are computed after the shuffle.
    ``partitions`` (at most 2,048) is the number of partitions used to permute the rows.
    """
    text_bytes = "binary(coalesce(text, ''))"
    return shuffle_into_shards(
        _read_texts(spark, data_dir), SHARDS, partitions=partitions
    ).selectExpr(
        "doc_id",
        f"length({text_bytes}) + 1L as size",
        f"crc32({text_bytes}) as text_crc32",
        "'rows' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page under ``spark.checkpoint.dir``, and report the records as read back."""
    pages = read_table(spark, data_dir, "pages")
    records = read_archives(write_archives(pages, scratch_dir(spark, "archives")))
    content_length = "bigint(http_headers['content-length'])"
    return records.selectExpr(
        "bigint(fields['page-id']) as page_id",
        f"if(fields['warc-type'] = 'revisit', {content_length}, length(payload)) as payload_bytes",
        "substring_index(fields['warc-payload-digest'], ':', -1) as payload_digest",
        "fields['warc-type'] as record_type",
        "bigint(fields['refers-to-page-id']) as refers_to",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = encode_texts(
        _read_texts(spark, data_dir), get_tokenizer_path(), round_trip=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) as n_tokens",
        "sha2(concat_ws(' ', cast(ids as array<string>)), 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
        "n_chunks",
        "n_shared_chunks",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = fit_languages(docs.filter("not held_out"))
    predictions = identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return predictions.drop("text")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the matching items."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.report().select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            _concat_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license notices and count exact matches of four common licenses."""
    scanned = scan_licenses(_read_texts(spark, data_dir))
    base_matches = F.filter(
        "notices", lambda x: (x["edits"] == 0) & x["phrase"].isin(*BASE_PHRASES)
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        _concat_sorted_distinct(F.col("base.label")).alias("base_labels"),
        F.array_join("licenses", ",").alias("labels"),
        "score",
        F.to_json("notices").alias("notices"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the line chunks that occur earlier in the corpus."""
    docs = _read_texts(spark, data_dir).withColumn(
        "n_chars_before", F.length("text").cast("long")
    )
    return remove_repeated_chunks(docs).selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed_lines)) as n_removed_lines",
        "coalesce(n_chars_before - length(text), 0) as n_removed_chars",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-5 words that occur at least 100 times."""
    return mine_collocations(read_table(spark, data_dir, "documents")).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count as a",
        "left_count as l",
        "right_count as r",
        "lang_words as n",
        "score",
    )


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by MinHash at a threshold of 0.8 on four-word shingles."""
    return minhash_components(
        _read_texts(spark, data_dir), threshold=0.8, shingle_words=4
    )


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fill-in-the-middle split and digests of the output and restored text."""
    return fill_in_middle(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )
