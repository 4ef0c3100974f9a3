"""Byte-pair encoding (BPE) with chunk-level deduplication, and decoding.

Texts are split into content-defined chunks with a rolling hash, so identical passages produce
identical chunks at any offset. Chunks that occur more than once in the corpus are encoded once, and
their token ids are joined back to the documents. A chunk boundary may fall inside a word, so the
text around it is re-encoded, expanding until the new token ids match those of the chunks.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from deskledger.llm.batches import (
    broadcast_object,
    list_array,
    apply_row_udf,
    apply_arrow_udf,
)
from deskledger.llm.frames import (
    split_by_bloom_filter,
    sparse_lookup,
    stage_to_storage,
    sanitize_text,
    unpack_row,
    pack_row,
)
from deskledger.operators.joins import lookup

MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_CHARS = 32

# Characters with the Unicode White_Space property.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Matches a word with its leading whitespace, or trailing whitespace at the end of the text.
_WORDS = re.compile(f"[{_SPACES}]*+[^{_SPACES}]++|[{_SPACES}]++")
_PROBE_TEXT = "It's  a probe,\n\n\twith 123 naïve words! "


class CachedTokenizer(dict):
    """Tokenizer with a bounded per-word cache. Token ids are packed into bytes as int32 values."""

    def __init__(self, definition: str):
        super().__init__()
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.tokens = pa.array(tokens, pa.string())
        if self.encode(_PROBE_TEXT) != self._ids(_PROBE_TEXT):
            raise ValueError(
                "this tokenizer's tokens reach from one word into the next"
            )

    def __reduce__(self) -> tuple:
        return CachedTokenizer, (self.definition,)

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(word)
        if len(word) <= MAX_CACHED_WORD_CHARS:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _ids(self, text: str) -> bytes:
        return array(
            "i", self.tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _WORDS.findall(text)))

    def stitch(self, chunks: Iterable[tuple[str, bytes]]) -> bytes:
        """Merge independently encoded chunks into the token ids of the full text.

        Text around a chunk boundary is buffered until reaching a chunk whose re-encoded first and
        last words match the prefix and suffix of its ids. The ids between them can be reused, since
        no token crosses a word boundary, and the buffered text is re-encoded.
        """
        segments, buffer = [], []
        for chunk, ids in chunks:
            first_word, last_word = _get_boundary_words(chunk)
            if len(first_word) < len(chunk):
                prefix, suffix = self[first_word], self[last_word]
                if ids.startswith(prefix) and ids.endswith(suffix, len(prefix)):
                    segments.append(self.encode("".join([*buffer, first_word])))
                    segments.append(ids[len(prefix) : len(ids) - len(suffix)])
                    buffer = [last_word]
                    continue
            buffer.append(chunk)
        return b"".join([*segments, self.encode("".join(buffer))])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        ids = ids.fill_null([])
        if self.tokenizer.decoder is not None:
            texts = [
                self.tokenizer.decode(row, skip_special_tokens=False)
                for row in ids.tolist()
            ]
            return pa.array(texts, pa.string())
        tokens = list_array(
            ids.value_lengths().to_numpy(), self.tokens.take(ids.flatten())
        )
        return pc.binary_join(tokens, " ")


def _get_boundary_words(chunk: str) -> tuple[str, str]:
    lookback = 24
    while len(words := _WORDS.findall(chunk[-lookback:])) < 2 and lookback < len(chunk):
        lookback *= 4
    return _WORDS.match(chunk)[0], words[-1]


def split_content_defined_chunks(text: str, chunk_chars: int) -> list[str]:
    """Split text into chunks of about ``chunk_chars`` using a 32-character rolling Gear hash."""
    hashes = np.frombuffer(text.encode("utf-32-le"), np.uint32) * np.uint32(0x9E3779B1)
    hashes ^= hashes >> 15
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << shift
    min_chars = max(chunk_chars // 8, 1)
    boundaries = [0]
    for boundary in np.flatnonzero(hashes < (1 << 32) // chunk_chars).tolist():
        if boundaries[-1] + min_chars <= boundary <= len(text) - min_chars:
            boundaries.append(boundary)
    return [
        text[start:end]
        for start, end in pairwise([*boundaries, len(text)])
        if start < end
    ]


def _fingerprint(chunk: str) -> bytes:
    return xxh3_128_digest(chunk.encode())


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> Path:
    """Return the path of a tokenizer file under the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def _broadcast_tokenizer(spark: SparkSession, tokenizer_path: str | Path) -> Broadcast:
    """Broadcast the tokenizer so executors need no file and reuse their word cache across tasks."""
    return broadcast_object(
        spark, CachedTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))
    )


def _encode_shared_chunks(
    texts: DataFrame, tokenizer_bc: Broadcast, chunk_chars: int
) -> tuple[DataFrame, DataFrame]:
    """Return the text-to-chunk mapping and the token ids for chunks that occur more than once."""

    def fingerprint_chunks(text: str) -> list[bytes]:
        return [
            _fingerprint(chunk)
            for chunk in split_content_defined_chunks(text, chunk_chars)
        ]

    def encode_assigned_chunks(
        text: str, fingerprints: list[bytes]
    ) -> list[tuple[bytes, bytes]]:
        chunks = {
            _fingerprint(chunk): chunk
            for chunk in split_content_defined_chunks(text, chunk_chars)
        }
        return [
            (key, tokenizer_bc.value.encode(chunks[key]))
            for key in fingerprints
            if key in chunks
        ]

    chunks = apply_row_udf(fingerprint_chunks, "array<binary>", F.col("text"))
    occurrences = texts.select("holder", chunks.alias("chunks"))
    occurrences = stage_to_storage(
        occurrences.select("holder", F.explode("chunks").alias("chunk")), "text-chunks"
    )
    shared = occurrences.groupBy("chunk").agg(
        F.min("holder").alias("holder"), F.count("*").alias("n")
    )
    shared = stage_to_storage(shared.filter("n > 1").drop("n"), "shared-chunks")

    assignments = shared.groupBy("holder").agg(F.collect_list("chunk").alias("wanted"))
    source_texts = (
        split_by_bloom_filter(texts, shared, "holder")[0]
        .dropDuplicates(["holder"])
        .join(assignments, "holder")
    )
    return_type = "array<struct<chunk binary, ids binary>>"
    encoded = apply_row_udf(
        encode_assigned_chunks, return_type, F.col("text"), F.col("wanted")
    )
    chunk_refs = sparse_lookup(occurrences, shared.select("chunk"), "chunk").distinct()
    return (
        stage_to_storage(chunk_refs, "chunk-holders"),
        source_texts.select(encoded.alias("encoded")).select(F.inline("encoded")),
    )


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str | Path,
    chunk_chars: int = 768,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``ids``, identical to tokenizing the full text with no added tokens or truncation.

    ``tokenizer_path`` is a ``tokenizers`` file. Its tokens must not cross word boundaries, as in
    word-level and byte-level BPE; otherwise ``ValueError`` is raised. ``n_chunks`` counts the
    text's chunks and ``n_shared_chunks`` counts those encoded once for the whole corpus.
    ``round_trip`` also adds ``decoded``, as :func:`decode_ids` would, in the same pass.

    Null and empty texts produce no token ids. Document ids are ignored, duplicate rows are
    preserved, and there is no text length limit. Only 128-bit fingerprints, the token ids of shared
    chunks and the documents containing a shared chunk are shuffled.
    """
    if chunk_chars < 2:
        raise ValueError("chunk_chars must be at least 2")
    tokenizer_bc = _broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    keyed = docs.select(pack_row(), F.xxhash64("text").alias("holder"))
    text = sanitize_text("row.text")
    texts = keyed.select("holder", text.alias("text"))
    chunk_refs, encoded_chunks = _encode_shared_chunks(texts, tokenizer_bc, chunk_chars)
    chunks_by_text = (
        lookup(chunk_refs, encoded_chunks, ["chunk"])
        .groupBy("holder")
        .agg(F.collect_list(F.struct("chunk", "ids")).alias("ready"))
    )
    candidates, unmatched = split_by_bloom_filter(keyed, chunk_refs, "holder")
    joined = lookup(candidates, chunks_by_text, ["holder"], "left")
    joined = joined.unionByName(unmatched, allowMissingColumns=True)

    def encode_document(
        text: str, shared_chunks: list[dict] | None
    ) -> tuple[bytes, int, int]:
        ids_by_fingerprint = {
            entry["chunk"]: entry["ids"] for entry in shared_chunks or ()
        }
        chunks = split_content_defined_chunks(text, chunk_chars)
        cached_ids = [ids_by_fingerprint.get(_fingerprint(chunk)) for chunk in chunks]
        ids = tokenizer_bc.value.stitch(
            (chunk, tokenizer_bc.value.encode(chunk) if ids is None else ids)
            for chunk, ids in zip(chunks, cached_ids, strict=True)
        )
        return ids, len(chunks), len(chunks) - cached_ids.count(None)

    fields = {"ids": "array<int>", "n_chunks": "long", "n_shared_chunks": "long"}
    fields |= {"decoded": "string"} if round_trip else {}

    def encode_batch(texts: pa.Array, shared_chunks: pa.Array) -> pa.Array:
        packed, *counts = zip(
            *map(encode_document, texts.to_pylist(), shared_chunks.to_pylist()),
            strict=True,
        )
        ids = list_array(
            [len(buf) // 4 for buf in packed], np.frombuffer(b"".join(packed), "i")
        )
        decoded = [tokenizer_bc.value.decode(ids)] if round_trip else []
        return pa.StructArray.from_arrays(
            [ids, *map(pa.array, counts), *decoded], list(fields)
        )

    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    result = joined.select(
        "row",
        apply_arrow_udf(encode_batch, schema, text, F.col("ready")).alias("result"),
    )
    return unpack_row(result, **{name: F.col("result")[name] for name in fields})


def decode_ids(encoded: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, keeping special tokens.

    A null or empty list decodes to an empty string. All ids must be in the tokenizer's vocabulary.
    """
    tokenizer_bc = _broadcast_tokenizer(encoded.sparkSession, tokenizer_path)
    decoded = apply_arrow_udf(
        lambda ids: tokenizer_bc.value.decode(ids), "string", F.col("ids")
    )
    return encoded.withColumn("decoded", decoded)
