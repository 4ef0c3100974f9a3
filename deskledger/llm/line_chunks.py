"""Corpus-wide passage deduplication using content-defined chunking of lines.

A rolling hash is computed over the hashes of a text's non-blank lines, and chunks end at its
local minima. Boundaries therefore depend only on nearby lines: within a repeated passage they
fall at the same positions, regardless of the preceding text.

The chunks at either end of a passage also include surrounding text, and a passage with few lines
may contain no complete chunk. To cover these cases, the shortest line spans that exceed a word
threshold are also treated as chunks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskledger.llm.frames import (
    document_key,
    let,
    split_by_bloom_filter,
    sparse_lookup,
    stage_to_storage,
    unpack_row,
    pack_row,
)
from deskledger.operators.joins import lookup


def _span_text(lines: Column, span: Column) -> Column:
    indexes = F.sequence(span["first"], span["last"])
    return F.array_join(F.transform(indexes, lambda index: lines[index]), "\n")


def _span(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))


def _indexes(values: Column) -> Column:
    return F.transform(values, lambda _, index: index)


def _fingerprint(passage: Column) -> Column:
    return F.xxhash64(passage)


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute each line's rolling hash by XORing the shifted hashes of the last ``window`` lines."""

    def hash_at(_: Column, index: Column) -> Column:
        window_hashes = (
            F.coalesce(F.get(hashes, index - lag), F.lit(0)) for lag in range(window)
        )
        shifted = (F.shiftleft(value, lag) for lag, value in enumerate(window_hashes))
        return reduce(lambda left, right: left.bitwiseXOR(right), shifted)

    return F.transform(hashes, hash_at)


def _chunk_boundaries(rolling: Column) -> Column:
    """Return chunk end indexes: local minima leaving at least two lines per side, and the last line."""
    last = F.size(rolling) - 1

    def is_boundary(index: Column) -> Column:
        is_local_min = rolling[index] < F.least(
            F.get(rolling, index - 1), F.get(rolling, index + 1)
        )
        return (index > 0) & ((index == last) | (index < last - 1) & is_local_min)

    return F.filter(_indexes(rolling), is_boundary)


def _passage_spans(word_counts: Column, passage_words: int) -> Column:
    """Find the shortest spans exceeding ``passage_words`` words in both directions from each line."""

    def extend_span(acc: Column, index: Column) -> Column:
        extended = F.struct(
            (acc["words"] + word_counts[index]).alias("words"), index.alias("end")
        )
        return F.when(acc["words"] > passage_words, acc).otherwise(extended)

    def find_shortest_span(start: Column, limit: Column) -> Column:
        def finish(acc: Column) -> Column:
            span = _span(F.least(start, acc["end"]), F.greatest(start, acc["end"]))
            return F.when(acc["words"] > passage_words, span)

        initial = F.struct(F.lit(0).alias("words"), start.alias("end"))
        return F.aggregate(F.sequence(start, limit), initial, extend_span, finish)

    def find_spans_from(_: Column, start: Column) -> Column:
        upper_bound = F.least(start + passage_words, F.size(word_counts) - 1)
        lower_bound = F.greatest(start - passage_words, F.lit(0))
        return F.array(
            find_shortest_span(start, upper_bound),
            find_shortest_span(start, lower_bound),
        )

    return F.array_compact(F.flatten(F.transform(word_counts, find_spans_from)))


def _distinct_spans(spans: Column) -> Column:
    """Deduplicate spans as packed longs, since ``array_distinct`` is quadratic on structs."""

    def pack(span: Column) -> Column:
        return F.shiftleft(span["first"].cast("long"), 32) + span["last"]

    def unpack(packed: Column) -> Column:
        return _span(
            F.shiftright(packed, 32).cast("int"), (packed % (1 << 32)).cast("int")
        )

    return F.transform(F.array_distinct(F.transform(spans, pack)), unpack)


def _spans(lines: Column, window: int, passage_words: int | None) -> Column:
    """Return the first and last line index of each chunk."""

    def build_chunk_spans(line_indexes: Column) -> Column:
        def boundaries_to_spans(boundaries: Column) -> Column:
            def to_span(end: Column, index: Column) -> Column:
                return _span(
                    line_indexes[
                        F.coalesce(F.get(boundaries, index - 1) + 1, F.lit(0))
                    ],
                    line_indexes[end],
                )

            return F.transform(boundaries, to_span)

        hashes = F.transform(line_indexes, lambda index: F.xxhash64(lines[index]))
        rolling = let(hashes, lambda line_hashes: _rolling_hashes(line_hashes, window))
        return let(let(rolling, _chunk_boundaries), boundaries_to_spans)

    def build_all_spans(line_indexes: Column) -> Column:
        counts = F.transform(
            line_indexes, lambda index: F.regexp_count(lines[index], F.lit("\\S+"))
        )
        passages = let(
            counts, lambda word_counts: _passage_spans(word_counts, passage_words)
        )
        spans = F.transform(
            passages,
            lambda span: _span(line_indexes[span["first"]], line_indexes[span["last"]]),
        )
        return _distinct_spans(F.concat(build_chunk_spans(line_indexes), spans))

    non_blank_indexes = F.filter(
        _indexes(lines), lambda index: lines[index].rlike("\\S")
    )
    return let(
        non_blank_indexes,
        build_chunk_spans if passage_words is None else build_all_spans,
    )


def line_chunks(
    text: Column, window: int = 2, passage_words: int | None = 50
) -> Column:
    """Split text into chunks with zero-based ``first`` and ``last`` lines and a ``fingerprint``."""

    def build_chunks(lines: Column) -> Column:
        return F.transform(
            _spans(lines, window, passage_words),
            lambda span: span.withField(
                "fingerprint", _fingerprint(_span_text(lines, span))
            ),
        )

    return let(F.split(text, "\n"), build_chunks)


def _select_covering_chunks(chunks: DataFrame) -> DataFrame:
    """Select a subset of chunks that covers the same lines with little overlap.

    Chunks of similar length that start within that length of each other all overlap, so only the
    one that starts first and the one that ends last are needed.
    """
    log2_length = F.expr("length(bin(last - first + 1)) - 1")
    chunk = F.struct("first", "last", "fingerprint")
    outermost = F.array(F.min(chunk), F.max_by(chunk, F.struct("last", "first")))
    buckets = chunks.groupBy(
        "doc", log2_length, F.call_function("shiftright", F.col("first"), log2_length)
    )
    return buckets.agg(F.array_distinct(outermost).alias("kept")).select(
        "doc", F.inline("kept")
    )


def _find_duplicate_candidates(texts: DataFrame, chunks: DataFrame) -> DataFrame:
    """Collect each document's chunks with a previously seen fingerprint, plus the original text."""
    position = F.struct("doc", "first", "last")
    first_occurrences = chunks.groupBy("fingerprint").agg(
        F.min(position).alias("at"), F.count("*").alias("n")
    )
    first_occurrences = stage_to_storage(
        first_occurrences.filter("n > 1").drop("n"), "first-chunks"
    )
    candidates = sparse_lookup(chunks, first_occurrences, "fingerprint").filter(
        position != F.col("at")
    )
    candidates = stage_to_storage(_select_covering_chunks(candidates), "later-chunks")
    source_chunks = first_occurrences.join(
        candidates.select("fingerprint").distinct(), "fingerprint", "left_semi"
    )
    source_chunks = stage_to_storage(
        source_chunks.select("fingerprint", "at.*"), "quoted-chunks"
    )

    spans_by_doc = source_chunks.groupBy("doc").agg(
        F.collect_list(F.struct("fingerprint", "first", "last")).alias("spans")
    )
    source_docs = (
        split_by_bloom_filter(texts, source_chunks, "doc")[0]
        .dropDuplicates(["doc"])
        .join(spans_by_doc, "doc")
    )
    spans_with_text = let(
        F.split("text", "\n"),
        lambda lines: F.transform(
            "spans", lambda span: span.withField("original", _span_text(lines, span))
        ),
    )
    originals = source_docs.select(F.inline(spans_with_text)).select(
        "fingerprint", "original"
    )
    return (
        lookup(candidates, originals.hint("merge"), ["fingerprint"])
        .groupBy("doc")
        .agg(F.collect_list(F.struct("first", "last", "original")).alias("suspects"))
    )


def _remove_verified_duplicates(lines: Column) -> Column:
    """Remove the candidate chunks that are byte-identical to their first occurrence."""
    duplicates = F.filter(
        "suspects", lambda span: _span_text(lines, span) == span["original"]
    )
    duplicate_indexes = F.flatten(
        F.transform(duplicates, lambda span: F.sequence(span["first"], span["last"]))
    )

    def remove_lines(removed: Column) -> Column:
        remaining = F.transform(
            F.array_except(_indexes(lines), removed), lambda index: lines[index]
        )
        return F.struct(
            F.array_join(remaining, "\n").alias("text"), removed.alias("removed")
        )

    return let(F.sort_array(F.array_distinct(duplicate_indexes)), remove_lines)


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, passage_words: int | None = 50
) -> DataFrame:
    """Remove duplicate chunks from ``text``, keeping the first occurrence in the corpus.

    Adds ``removed_lines``, the zero-based indexes of the removed lines. A chunk has at least two
    non-blank lines, and three on average; ``window`` is the number of lines in the rolling hash.
    Unless ``passage_words`` is None, a repeated passage of whole lines with more than that many
    words is removed entirely, regardless of chunk boundaries. Fingerprints only identify
    candidates: a chunk is removed only if it is byte-identical to the first occurrence.

    Occurrences are ordered by ``doc_id`` (nulls last) and then by line, so every distinct line is
    retained somewhere in the corpus. Rows with the same id and text are treated as one document
    and get the same result; different texts with the same id are ordered by hash. Null and empty
    texts are unchanged, and a fully duplicated text becomes blank.

    Only fingerprints and documents containing a repeated chunk are shuffled. Very frequent chunks
    are reduced to their first position before the shuffle and are never collected in one task.
    """
    if window < 1 or (passage_words is not None and passage_words < 0):
        raise ValueError("window must be positive, and passage_words not negative")
    keyed_docs = docs.select(pack_row(), document_key().alias("doc"))
    texts = keyed_docs.select("doc", "row.text")
    chunks = texts.select(
        "doc", F.inline(line_chunks(F.col("text"), window, passage_words))
    )
    candidates = stage_to_storage(
        _find_duplicate_candidates(texts, stage_to_storage(chunks, "line-chunks")),
        "repeated-chunks",
    )

    deduplicated = F.when(
        F.isnotnull("suspects"),
        let(F.split("row.text", "\n"), _remove_verified_duplicates),
    )
    return unpack_row(
        sparse_lookup(keyed_docs, candidates, "doc", "left").withColumn(
            "outcome", deduplicated
        ),
        text=F.coalesce("outcome.text", "row.text"),
        removed_lines=F.coalesce("outcome.removed", F.array()),
    )
