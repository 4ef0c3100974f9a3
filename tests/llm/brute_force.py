"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def get_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    """Return all word n-grams. A non-empty input shorter than ``n`` gives one shorter n-gram."""
    return [
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    ]


def word_statistics(text: str | None) -> tuple[int, ...]:
    words = split_on_whitespace(text)
    lines = (text or "").split("\n")
    trigrams = get_ngrams(words, 3) if len(words) >= 3 else []
    counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(
            bool(split_on_whitespace(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for k in range(3)
            }
        ),
    )


def jaccard_components(
    texts: dict, threshold: str = "0.75", shingle_size: int = 5
) -> list[tuple]:
    """Return each text's ID, shingle count, connected component and degree by comparing all pairs."""
    min_similarity = Fraction(threshold)
    shingles = {
        doc_id: set(
            get_ngrams(
                split_on_whitespace((text or "").translate(_LOWER)), shingle_size
            )
        )
        for doc_id, text in texts.items()
    }
    components, degrees = {doc_id: doc_id for doc_id in texts}, Counter()
    for left, right in combinations(texts, 2):
        if not shingles[left].isdisjoint(shingles[right]):
            if len(shingles[left] & shingles[right]) >= min_similarity * len(
                shingles[left] | shingles[right]
            ):
                degrees.update((left, right))
                low, high = sorted((components[left], components[right]))
                if low != high:
                    components = {
                        doc_id: low if label == high else label
                        for doc_id, label in components.items()
                    }
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in texts
    )


def compute_contamination(
    text: str | None, items: list[tuple], ngram_size: int = 13
) -> tuple:
    """Return a text's word count, matched word count, matched item IDs and contamination flag."""
    words = split_normalized_words(text)
    matched_positions = set()
    matched_ids = set()
    normalized_text = f" {' '.join(words)} "
    for item_id, item_text in items:
        for ngram in get_ngrams(split_normalized_words(item_text), ngram_size):
            if f" {' '.join(ngram)} " in normalized_text:
                for start in range(len(words)):
                    if tuple(words[start : start + len(ngram)]) == ngram:
                        matched_positions.update(range(start, start + len(ngram)))
                        matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids - {None}),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            substitution_cost = prev_row[j] + (left_char != right_char)
            row.append(min(substitution_cost, prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def lcs_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_value in left:
        prev_row, row = row, [0]
        for j, right_value in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_value == right_value
                else max(prev_row[j + 1], row[-1])
            )
    return row[-1]
