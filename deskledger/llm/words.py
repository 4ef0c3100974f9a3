"""Vectorized word tokenization and 64-bit shingle hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACE = ord(" ")
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


WHITESPACE_DELIMITED = _build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
ALPHABETIC = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalpha())
)


def normalize_text(text: str, translation_table: bytes) -> bytes:
    """Return the normalized words as UTF-8, separated and surrounded by single spaces."""
    return b" ".join([b"", *text.encode().translate(translation_table).split(), b""])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    ``counts`` holds the word count of each text. For each word, ``text`` is the index of its text,
    ``position`` is its index within that text, and ``remaining`` is the number of words left in
    that text, including itself.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self._data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self._data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        offsets = np.searchsorted(
            self._starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
        )
        self.counts = np.diff(offsets)
        self.text = np.repeat(np.arange(len(encoded)), self.counts)
        self.position = np.arange(len(self.text)) - offsets[self.text]
        self.remaining = self.counts[self.text] - self.position
        self._hashes = self._hash_words()

    def _hash_words(self) -> np.ndarray:
        """Hash each word by summing position-dependent hashes of its 8-byte chunks."""
        lengths = self._ends - self._starts
        chunk_counts = (lengths + 7) >> 3
        first_chunk = np.cumsum(chunk_counts) - chunk_counts
        word_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        offsets = (np.arange(len(word_idx)) - first_chunk[word_idx]) << 3
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        bytes_left = lengths[word_idx] - offsets
        values = (
            uint64_view[self._starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        return np.add.reduceat(
            mix64(mix64(values) + bytes_left.view(np.uint64)), first_chunk
        )

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word, truncated at its text's end."""
        padded = np.concatenate([self._hashes, np.zeros(width, np.uint64)])
        hashes = np.zeros_like(self._hashes)
        for offset in reversed(range(width)):
            hashes *= _GOLDEN_GAMMA
            hashes += padded[offset : offset + len(hashes)] * (self.remaining > offset)
        return mix64(hashes).view(np.int64)

    def between(self, start: int, end: int) -> list[str]:
        """Return the words from index ``start`` (inclusive) to ``end`` (exclusive)."""
        if start >= end:
            return []
        segment = self._data[self._starts[start] : self._ends[end - 1]]
        return [word.decode() for word in segment.split()]
