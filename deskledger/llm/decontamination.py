"""Detect benchmark contamination in a corpus with a prefix-filtered join on shingle sets.

A text span missing at most m of a passage's shingles must contain one of any m + 1 of them. Each
passage is therefore indexed by the m + 1 shingles that are rarest in the corpus. Their occurrences
are joined to the index, length and position filters narrow the start offsets, and each candidate
span is verified on its actual words. Only a fixed-size bitmap is collected or broadcast.

A passage shared by many items, such as an instruction, is indexed and verified once. Item ids are
joined back only when the output needs them, and once for all passages with the same item set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskledger.llm.batches import list_array, apply_arrow_udf, iter_slices
from deskledger.llm.frames import (
    BITMAP_CELLS,
    document_key,
    build_key_bitmap,
    sparse_lookup,
    stage_to_storage,
    sanitize_text,
    unpack_row,
    pack_row,
)
from deskledger.llm.words import ALPHANUMERIC, TokenizedTexts
from deskledger.operators.joins import lookup


@dataclass(frozen=True)
class ContaminationResult:
    """Result of running :func:`find_contamination` on ``docs``."""

    docs: DataFrame
    _lengths: DataFrame
    _found: DataFrame
    _items: DataFrame

    def matches(self) -> DataFrame:
        """Return matched spans with ids, ``start`` word offset, ``length`` and ``containment``."""
        joined = self._found.join(self._items, "passage")
        spans = joined.select(
            "doc", "item_id", "start", "length", "containment"
        ).distinct()
        return spans.select("doc.doc_id", "*").drop("doc")

    def _named_items(self) -> DataFrame:
        """Return matched (``doc``, ``item_id``) pairs, once per distinct item set they occur in."""
        hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "item_id")) for seed in (0, 1))
        item_sets = self._items.groupBy("passage").agg(
            F.array(F.count("*"), *hashes).alias("item_set")
        )
        item_sets = stage_to_storage(item_sets, "item-sets")
        matched_docs, items = (
            lookup(df, item_sets, ["passage"]).select("item_set", column).distinct()
            for df, column in ((self._found, "doc"), (self._items, "item_id"))
        )
        # Salt the join to spread hot item sets: its inputs are too small for Spark to detect skew.
        num_partitions = int(
            item_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        matched_docs = matched_docs.withColumn(
            "lane", F.pmod(F.xxhash64("doc"), F.lit(num_partitions))
        )
        salted_items = (
            matched_docs.select("item_set", "lane").distinct().join(items, "item_set")
        )
        joined = matched_docs.repartition(num_partitions, "item_set", "lane").join(
            salted_items, ["item_set", "lane"]
        )
        return joined.select("doc", "item_id")

    def _hits(self, min_hit_ratio: float) -> DataFrame:
        threshold = Fraction(min_hit_ratio).limit_denominator(10**6)
        hit_positions = F.flatten(
            F.collect_set(F.expr("sequence(start, start + length - 1)"))
        )
        is_contaminated = (
            F.col("n_hit") * threshold.denominator
            >= F.col("n_words") * threshold.numerator
        )
        return (
            self._found.groupBy("doc", "n_words")
            .agg(F.size(F.array_distinct(hit_positions)).cast("long").alias("n_hit"))
            .select("doc", "n_hit", is_contaminated.alias("contaminated"))
        )

    def report(self, min_hit_ratio: float = 0.05) -> DataFrame:
        """Return ``n_words``, matched word count ``n_hit`` and sorted ``item_ids`` per document.

        A document is ``contaminated`` if it has matches and they cover at least ``min_hit_ratio``
        of its words.
        """
        item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
        items_by_doc = self._named_items().groupBy("doc").agg(item_ids)
        hits = self._hits(min_hit_ratio).join(items_by_doc, "doc")
        return lookup(self._lengths, hits, ["doc"], "left").selectExpr(
            "doc.doc_id",
            "n_words",
            "coalesce(n_hit, 0) as n_hit",
            "coalesce(item_ids, array()) as item_ids",
            "coalesce(contaminated, false) as contaminated",
        )

    def clean_documents(self, min_hit_ratio: float = 0.05) -> DataFrame:
        """Return the uncontaminated rows of ``docs``, shuffling only possibly contaminated ones."""
        contaminated = (
            self._hits(min_hit_ratio)
            .filter("contaminated")
            .select("doc", "contaminated")
        )
        keyed = self.docs.select(pack_row(), document_key().alias("doc"))
        flagged = sparse_lookup(
            keyed, stage_to_storage(contaminated, "contaminated"), "doc", "left"
        )
        return unpack_row(flagged.filter("contaminated is null"))


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int | None, shingle_words: int
) -> DataFrame:
    """Return each item's sliding windows with ``words``, ``passage`` digest and shingle hashes."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        word_strings = pa.array(words.between(0, len(words.text)), pa.string())
        tokens = words.shingles(shingle_words)
        columns = [
            list_array(words.counts, word_strings),
            list_array(words.counts, tokens),
        ]
        return pa.StructArray.from_arrays(columns, ["words", "tokens"])

    item = apply_arrow_udf(
        tokenize, "words array<string>, tokens array<long>", sanitize_text()
    )
    length = F.least(F.size("item.words"), F.lit(window_words).cast("int"))
    windows = (
        benchmark.select("item_id", item.alias("item"))
        .withColumns({"length": length, "width": F.least(length, F.lit(shingle_words))})
        .filter("length > 0")
        .withColumn("at", F.expr("explode(sequence(1, size(item.words) - length + 1))"))
        .selectExpr(
            "item_id",
            "length",
            "width",
            "slice(item.words, at, length) as words",
            "slice(item.tokens, at, length - width + 1) as tokens",
        )
        .withColumn(
            "passage", F.unhex(F.sha2(F.array_join("words", " "), 256)).substr(1, 16)
        )
    )
    return stage_to_storage(windows, "windows")


def _broadcast_token_bitmap(tokens: DataFrame) -> Broadcast:
    cells = build_key_bitmap(tokens, F.col("token")).toArrow()
    bitmap = np.zeros(BITMAP_CELLS, np.int64)
    bitmap[cells["bitmap_cell"].to_numpy()] = cells["bitmap_bits"].to_numpy()
    return tokens.sparkSession.sparkContext.broadcast(bitmap)


def _find_candidate_shingles(
    words: TokenizedTexts, width: int, bitmap: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word indices and hashes of shingles that pass the Bloom filter."""
    tokens = words.shingles(width)
    is_set = bitmap[tokens >> 6 & len(bitmap) - 1] >> (tokens & 63) & 1
    starts = np.flatnonzero(is_set.astype(bool) & (words.remaining >= width))
    return starts, tokens[starts]


def _count_corpus_tokens(
    docs: DataFrame, tokens: DataFrame, widths: list[int]
) -> DataFrame:
    """Count the corpus frequency of each shingle hash in ``tokens``."""
    bitmap = _broadcast_token_bitmap(tokens)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in (
            batch_slice for batch in batches for batch_slice in iter_slices(batch)
        ):
            words = TokenizedTexts(batch_slice[0], ALPHANUMERIC)
            for width in widths:
                hashes = _find_candidate_shingles(words, width, bitmap.value)[1]
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)), ["token", "uses"]
                )

    counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_shingles, "token long, uses long"
    )
    return counts.groupBy("token").agg(F.sum("uses").alias("uses"))


def _build_prefix_index(
    docs: DataFrame, passages: DataFrame, widths: list[int]
) -> DataFrame:
    """Index each passage by its rarest shingles, recording each shingle's first ``offset``."""
    tokens = passages.select("passage", F.posexplode("tokens").alias("offset", "token"))
    counts = _count_corpus_tokens(docs, tokens, widths)
    tokens = tokens.groupBy("passage", "token").agg(F.min("offset").alias("offset"))
    sort_key = F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "token", "offset")
    sorted_tokens = (
        lookup(tokens, counts, ["token"], "left")
        .groupBy("passage")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("ordered"))
    )
    prefix = F.expr("slice(ordered, 1, size(ordered) - needed + 1)")
    index = passages.join(sorted_tokens, "passage").select("*", F.inline(prefix))
    return stage_to_storage(index.drop("tokens", "ordered", "uses"), "prefix-index")


def _probe_prefix_index(
    docs: DataFrame, index: DataFrame, max_length_by_width: dict[int, int]
) -> DataFrame:
    """Return each document's word count and candidate prefix shingles with their context words."""
    bitmap = _broadcast_token_bitmap(index)

    def probe_batch(texts: pa.Array) -> list[tuple[int, list]]:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        probes = [[] for _ in range(len(texts))]
        for width, length in max_length_by_width.items():
            for start, token in zip(
                *_find_candidate_shingles(words, width, bitmap.value), strict=True
            ):
                position = words.position[start]
                lookback = min(length - width, position)
                context = words.between(
                    start - lookback, start + min(length, words.remaining[start])
                )
                probes[words.text[start]].append(
                    (token, position, position - lookback, context)
                )
        return list(zip(words.counts, probes, strict=True))

    probe_type = (
        "struct<token long, position int, around_from int, around array<string>>"
    )
    probed = apply_arrow_udf(
        probe_batch, f"n_words long, probes array<{probe_type}>", sanitize_text()
    )
    probed = docs.select(document_key().alias("doc"), probed.alias("probed"))
    return stage_to_storage(probed.select("doc", "probed.*"), "probes")


def _shingle_set(words_col: str) -> Column:
    starts = F.sequence(F.lit(1), F.size(words_col) - F.col("width") + 1)
    shingles = F.transform(
        starts,
        lambda start: F.array_join(F.slice(words_col, start, F.col("width")), " "),
    )
    return F.array_distinct(shingles)


def _verify_candidates(candidates: DataFrame, is_verbatim: bool) -> DataFrame:
    """Apply length and position filters, then verify passage-length spans around each shingle."""
    length_filter = (
        "n_words >= length" if is_verbatim else "n_words - width + 1 >= needed"
    )
    max_shift = "0" if is_verbatim else "length"
    min_start = (
        f"greatest(position - offset - {max_shift}, position + width - length, 0)"
    )
    max_start = f"least(position - offset + {max_shift}, position, int(greatest(n_words - length, 0)))"
    spans = (
        candidates.filter(f"{length_filter} and {min_start} <= {max_start}")
        .withColumn("start", F.expr(f"explode(sequence({min_start}, {max_start}))"))
        .withColumn("stretch", F.expr("slice(around, start - around_from + 1, length)"))
    )
    if is_verbatim:
        is_match = F.expr("stretch = words")
        containment = F.lit(1.0)
    else:
        overlap = F.size(
            F.array_intersect(_shingle_set("words"), _shingle_set("stretch"))
        )
        is_match = overlap >= F.col("needed")
        containment = overlap / F.size(_shingle_set("words"))
    matches = spans.filter(is_match).withColumns(
        {"length": F.size("stretch"), "share": containment}
    )
    return matches.selectExpr(
        "doc", "n_words", "passage", "start", "length", "share as containment"
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = 13,
    min_containment: float | None = None,
    shingle_words: int = 3,
) -> ContaminationResult:
    """Find passages from ``benchmark`` (columns ``item_id`` and ``text``) in ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Passages
    are sliding windows of ``window_words`` words. If an item is shorter or ``window_words`` is
    None, the whole item is one passage. Matching is verbatim by default. With ``min_containment``,
    a span of the passage's length must contain at least that fraction of its distinct shingles.

    Null and empty texts never match on either side. Duplicate items count once, and items with a
    null id produce hits but are omitted from ``item_ids``. Every row of ``docs`` is reported,
    regardless of length, and is evaluated on its own text even if ids are duplicated or null.
    """
    threshold = Fraction(
        1 if min_containment is None else min_containment
    ).limit_denominator(10**6)
    if (
        not 0 < threshold <= 1
        or shingle_words < 1
        or (window_words is not None and window_words < 1)
    ):
        raise ValueError(
            "min_containment must lie in (0, 1], and numbers of words be positive"
        )
    n_shingles = F.size(F.array_distinct("tokens")).cast("long")
    min_overlap = F.ceil(n_shingles * threshold.numerator / threshold.denominator).cast(
        "int"
    )
    windows = _build_benchmark_windows(benchmark, window_words, shingle_words)
    passages = (
        windows.drop("item_id")
        .dropDuplicates(["passage"])
        .withColumn("needed", min_overlap)
    )
    passages = stage_to_storage(passages, "passages")
    max_length_by_width = dict(passages.groupBy("width").agg(F.max("length")).collect())
    index = _build_prefix_index(docs, passages, list(max_length_by_width))
    probed = _probe_prefix_index(docs, index, max_length_by_width)
    candidates = probed.select("doc", "n_words", F.inline("probes")).join(
        index, "token"
    )
    matches = stage_to_storage(
        _verify_candidates(candidates, is_verbatim=min_containment is None), "matches"
    )
    items = stage_to_storage(
        windows.select("passage", "item_id").distinct(), "passage-items"
    )
    return ContaminationResult(docs, probed.select("doc", "n_words"), matches, items)
