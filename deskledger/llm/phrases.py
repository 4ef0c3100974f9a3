"""Count frequent phrases with the two-pass SON algorithm (Savasere, Omiecinski and Navathe, 1995).

A phrase that occurs s times in a language occurs at least s * w times in some shard, where w is
that shard's fraction of the language's text. The steps are:

1. Mine each shard (consecutive texts that fit in a task's memory) in full at that local support.
2. Merge the fingerprints of the locally frequent phrases. Prune those that cannot reach s even
   with the maximum possible count from every shard that did not report them.
3. Count all candidates in all shards by their actual words and sum the counts. Pre-aggregate
   within a few tasks per core to avoid shuffling each phrase once per shard.

Fingerprint collisions can only add candidates, so the counts are exact. With more than s shards
the local support is 1. Step 2 then shuffles one fingerprint per distinct phrase per shard and does
all the pruning, so phrase text is still shuffled for candidates only.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from deskledger.functions.numbers import sum_or_zero
from deskledger.llm.batches import list_array, iter_slices
from deskledger.llm.frames import stage_to_storage, sanitize_text
from deskledger.llm.key_filter import broadcast_bloom_filter, might_contain
from deskledger.llm.words import mix64
from deskledger.operators.joins import lookup, estimate_row_bytes
from deskledger.runtime import core_count

UNKNOWN_LANGUAGE = "und"
# Performance tuning only. These values do not affect results.
SHARD_BYTES = 16 << 20
STRETCH_BYTES = 1 << 20
TEXT_BYTES_PER_BUCKET = 2 << 20
TALLY_BYTES = 32 << 20
COUNTING_TASKS_PER_CORE = 2

_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_SEGMENT_DELIMITER_PATTERN = re.compile(b"[" + re.escape(_SEGMENT_DELIMITERS) + b"]")
_NORMALIZATION_TABLE = bytes.maketrans(
    b"\t" + _SEGMENT_DELIMITERS, b" " + b"\n" * len(_SEGMENT_DELIMITERS)
).lower()
_LOCAL_COUNTS_SCHEMA = (
    "lang string, bucket long, hidden long, prints array<int>, surplus array<int>"
)


class _Phrases(NamedTuple):
    """Distinct phrases of one length, each with the starting word index of one occurrence."""

    length: int
    starts: np.ndarray
    counts: np.ndarray
    prints: np.ndarray


class _Shard:
    """Texts of one language, dictionary-encoded as a single sequence of word ids."""

    def __init__(self, table: pa.Table) -> None:
        self.lang = table["lang"][0].as_py()
        self.lang_bytes = table["lang_bytes"][0].as_py()
        self.bytes = pc.sum(pc.binary_length(table["text"])).as_py()
        texts = table["text"].cast(pa.large_binary())
        data = np.frombuffer(
            b"\n".join([b"", *texts.to_pylist(), b""]).translate(_NORMALIZATION_TABLE),
            "u1",
        )
        in_word = (data != ord(" ")) & (data != ord("\n"))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        self._opens_piece = np.zeros(len(starts) + 1, bool)
        self._opens_piece[
            np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
        ] = True

        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        buffers = pa.py_buffer(offsets), pa.py_buffer(data[in_word])
        encoded = pa.LargeStringArray.from_buffers(
            len(starts), *buffers
        ).dictionary_encode()
        self.words = encoded.indices.to_numpy()
        self._vocabulary = encoded.dictionary
        word_bytes = self._vocabulary.cast(pa.large_binary()).to_pylist()
        self._prints = np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        self._prints ^= np.uint64(xxh3_64_intdigest(self.lang.encode()))

    def local_support(self, min_count: int) -> int:
        return -(-min_count * self.bytes // self.lang_bytes)

    @property
    def buckets(self) -> int:
        """Number of hash buckets used to merge this language's fingerprints."""
        return self.lang_bytes // TEXT_BYTES_PER_BUCKET + 1

    def bucket_of(self, prints: np.ndarray) -> np.ndarray:
        return ((prints >> 32) % self.buckets).astype(np.min_scalar_type(self.buckets))

    def mine(
        self, max_words: int, predicate: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> Iterator[_Phrases]:
        """Yield, by length, the phrases that pass ``predicate`` along with all their subphrases."""
        starts = np.arange(len(self.words), dtype=np.int32)
        phrase_ids = self.words
        fingerprints = self._prints
        for length in range(1, max_words + 1):
            if length > 1:
                can_extend = (np.diff(starts) == 1) & ~self._opens_piece[starts[1:]]
                starts = starts[:-1][can_extend]
                pairs = phrase_ids[:-1][can_extend].astype(np.int64) << 32
                pairs |= self.words[starts + length - 1]
                pairs, phrase_ids = np.unique(pairs, return_inverse=True)
                fingerprints = mix64(
                    mix64(fingerprints)[pairs >> 32] + self._prints[pairs & 0xFFFFFFFF]
                )
            counts = np.bincount(phrase_ids, minlength=len(fingerprints))
            phrase_starts = np.empty(len(fingerprints), np.int32)
            phrase_starts[phrase_ids] = starts
            mask = predicate(counts, fingerprints)
            yield _Phrases(
                length, phrase_starts[mask], counts[mask], fingerprints[mask]
            )
            occurrence_mask = mask[phrase_ids]
            starts = starts[occurrence_mask]
            phrase_ids = phrase_ids[occurrence_mask]

    def spell(self, phrases: _Phrases) -> pa.Array:
        word_ids = (
            self.words[phrases.starts + offset] for offset in range(phrases.length)
        )
        words = (self._vocabulary.take(ids).cast(pa.string()) for ids in word_ids)
        return pc.binary_join_element_wise(*words, " ")


def _iter_text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield batch slices, splitting long texts at segment boundaries, which no phrase crosses."""
    text_index = batch.schema.get_field_index("text")
    field = batch.schema.field(text_index)
    for chunk in iter_slices(batch):
        # Only the last text in a slice can make it oversized.
        last_row = chunk.slice(chunk.num_rows - 1)
        data, start = last_row["text"][0].as_buffer(), 0
        if len(data) <= STRETCH_BYTES:
            yield chunk
            continue
        yield chunk.slice(0, chunk.num_rows - 1)
        while start < len(data):
            delimiter = _SEGMENT_DELIMITER_PATTERN.search(data, start + STRETCH_BYTES)
            end = delimiter.end() if delimiter else len(data)
            yield last_row.set_column(
                text_index, field, pa.array([bytes(data[start:end])], field.type)
            )
            start = end


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[_Shard]:
    """Split a partition into blocks of about ``SHARD_BYTES``, then split each by language."""

    def split_by_language(chunks: list[pa.RecordBatch]) -> Iterator[_Shard]:
        table = pa.Table.from_batches(chunks)
        return (
            _Shard(table.filter(pc.equal(table["lang"], lang)))
            for lang in table["lang"].unique()
        )

    buffer, buffer_bytes = [], 0
    for chunk in (chunk for batch in batches for chunk in _iter_text_slices(batch)):
        buffer.append(chunk)
        buffer_bytes += chunk.nbytes
        if buffer_bytes >= SHARD_BYTES:
            yield from split_by_language(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield from split_by_language(buffer)


def _candidate_keys(buckets: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Build phrase keys from the fields that remain after merging: bucket and 32 fingerprint bits."""
    return mix64(buckets.astype(np.uint64) << 32 | prints.astype(np.uint32)).view(
        np.int64
    )


def _find_locally_frequent(
    texts: DataFrame, min_count: int, max_words: int
) -> DataFrame:
    """Return fingerprints of the phrases that reach local support, per shard, length and bucket.

    ``hidden`` is the maximum count of an unreported phrase, and each shard emits it once per
    bucket. ``surplus`` is each reported phrase's count minus that maximum.
    """

    def mine_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            max_unreported = shard.local_support(min_count) - 1
            for phrases in shard.mine(
                max_words, lambda counts, _, cutoff=max_unreported: counts > cutoff
            ):
                emitted_bound = max_unreported if phrases.length == 1 else 0
                buckets = shard.bucket_of(phrases.prints)
                order = np.argsort(buckets, kind="stable")
                bucket_ids = (
                    np.arange(shard.buckets)
                    if emitted_bound
                    else np.unique(buckets).astype(np.int64)
                )
                sizes = np.diff(
                    np.searchsorted(buckets[order], bucket_ids, "right"), prepend=0
                )
                columns = {
                    "lang": pa.repeat(shard.lang, len(bucket_ids)),
                    "bucket": bucket_ids,
                    "hidden": np.full(len(bucket_ids), emitted_bound),
                    "prints": list_array(sizes, phrases.prints[order].astype(np.int32)),
                    "surplus": list_array(
                        sizes, (phrases.counts[order] - max_unreported).astype(np.int32)
                    ),
                }
                yield pa.record_batch(columns)

    return texts.mapInArrow(mine_partition, _LOCAL_COUNTS_SCHEMA)


def _candidates(reports: DataFrame, min_count: int) -> DataFrame:
    """Return the ``key`` of each locally frequent phrase that could reach ``min_count`` overall."""

    def merge_bucket(
        group_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fingerprints = np.zeros(0, np.int32)
        surplus = np.zeros(0)
        max_unreported = 0
        for batch in batches:
            combined = np.concatenate([fingerprints, batch["prints"].flatten()])
            fingerprints, inverse = np.unique(combined, return_inverse=True)
            surplus = np.bincount(
                inverse, np.concatenate([surplus, batch["surplus"].flatten()])
            )
            max_unreported += pc.sum(batch["hidden"]).as_py()
        candidates = fingerprints[surplus + max_unreported >= min_count]
        yield pa.record_batch(
            {"key": _candidate_keys(np.array([group_key[1].as_py()]), candidates)}
        )

    return reports.groupBy("lang", "bucket").applyInArrow(merge_bucket, "key long")


def _aggregate_counts(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum counts per phrase, flushing partial sums if they fill half of ``TALLY_BYTES``."""

    def sum_by_phrase(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(batches).group_by(
            ["lang", "phrase"], use_threads=False
        )
        summed = groups.aggregate([("count", "sum")]).select(
            ["lang", "phrase", "count_sum"]
        )
        return summed.rename_columns(batches[0].schema.names).to_batches()

    buffer, buffer_bytes = [], 0
    for batch in counts:
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes >= TALLY_BYTES:
            buffer = sum_by_phrase(buffer)
            buffer_bytes = sum(b.nbytes for b in buffer)
            if 2 * buffer_bytes >= TALLY_BYTES:
                yield from buffer
                buffer, buffer_bytes = [], 0
    if buffer:
        yield from sum_by_phrase(buffer)


def _count_candidates(
    texts: DataFrame, candidates: DataFrame, max_words: int
) -> DataFrame:
    """Count each candidate. The empty phrase holds each language's total word count."""
    bloom_filter = broadcast_bloom_filter(candidates, "key")

    def count_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):

            def is_candidate(
                _: np.ndarray, prints: np.ndarray, bound_shard: _Shard = shard
            ) -> np.ndarray:
                return might_contain(
                    bloom_filter.value,
                    _candidate_keys(bound_shard.bucket_of(prints), prints),
                )

            column_names = ["lang", "phrase", "count"]
            yield pa.record_batch(
                [[shard.lang], [""], [len(shard.words)]], column_names
            )
            for phrases in shard.mine(max_words, is_candidate):
                langs = pa.repeat(shard.lang, len(phrases.counts))
                yield pa.record_batch(
                    [langs, shard.spell(phrases), phrases.counts], column_names
                )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _aggregate_counts(count_by_shard(batches))

    coalesced = texts.coalesce(COUNTING_TASKS_PER_CORE * core_count(texts.sparkSession))
    partial_counts = coalesced.mapInArrow(
        count_partition, "lang string, phrase string, count long"
    )
    return partial_counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def frequent_phrases(
    docs: DataFrame, min_count: int = 100, max_words: int = 5
) -> DataFrame:
    """Find phrases of up to ``max_words`` words occurring at least ``min_count`` times per ``lang``.

    ASCII letters are lowercased. Texts are split into segments at ``.,;:!?`` and line breaks, and
    segments into words at spaces and tabs. A ``phrase`` never crosses a segment boundary and is
    joined by single spaces. Its ``count`` includes overlapping occurrences, and ``lang_words`` is
    the total word count of its language.

    A null ``lang`` becomes ``und``. Null and empty texts have no words, and duplicate rows are each
    counted. Long texts are split across shards, but a single segment is never split, even if it
    exceeds the shard size. Only ``lang`` and ``text`` are read.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be positive")
    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNKNOWN_LANGUAGE)
    )
    texts = docs.filter("text != ''").select(
        lang.alias("lang"), sanitize_text().alias("text")
    )
    lang_sizes = texts.groupBy("lang").agg(
        F.sum(F.octet_length("text")).alias("lang_bytes")
    )
    lang_sizes = stage_to_storage(lang_sizes, "language-sizes")
    (table_bytes,) = lang_sizes.agg(
        sum_or_zero(estimate_row_bytes(*lang_sizes.columns))
    ).first()
    texts = lookup(texts, lang_sizes, ["lang"], table_bytes=table_bytes)

    local_counts = _find_locally_frequent(texts, min_count, max_words)
    counts = _count_candidates(
        texts,
        stage_to_storage(_candidates(local_counts, min_count), "candidates"),
        max_words,
    )
    counts = stage_to_storage(
        counts.filter(f"count >= {min_count}"), "frequent-phrases"
    )
    totals = counts.filter("phrase = ''").selectExpr("lang", "count as lang_words")
    return lookup(
        counts.filter("phrase != ''"), totals, ["lang"], table_bytes=table_bytes
    )
