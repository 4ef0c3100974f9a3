"""Fuzzy matching of short license notices, tolerant of typos and OCR errors.

If a phrase is split into k + 1 seeds, any occurrence with at most k edits contains at least one
seed unchanged. All seeds are matched exactly in one pass, and the fuzzy matcher runs only on the
window around each hit.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskledger.llm.batches import apply_row_udf
from deskledger.llm.frames import sanitize_text, unpack_row, pack_row
from deskledger.llm.words import ALPHANUMERIC, normalize_text

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_MATCH_SCHEMA = (
    "struct<word long, start long, end long, label string, phrase string, edits int>"
)


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license, with the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Names and opening phrases of common licenses. Short phrases must match exactly, since a single
# edit could make them match ordinary words.
NOTICES = (
    Notice("agpl", "gnu affero general public license", 2),
    Notice("all-rights-reserved", "all rights reserved", 1),
    Notice("apache", "apache license", 1),
    Notice("apache", "apache license version 2 0", 3),
    Notice("bsd", "bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "cc by"),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc0", "cc0 1 0"),
    Notice("epl", "eclipse public license", 2),
    Notice("gfdl", "gnu free documentation license", 2),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("mit", "mit license"),
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 2),
)


class _NoticeMatcher:
    """Match notices with one Aho-Corasick seed automaton and a regex per notice and edit count."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = tuple(notices)
        self.phrases = [
            normalize_text(notice.phrase, ALPHANUMERIC).decode() for notice in notices
        ]
        self.matchers = []
        seed_positions = defaultdict(list)
        for notice_index, (notice, phrase) in enumerate(
            zip(notices, self.phrases, strict=True)
        ):
            n_seeds = notice.max_edits + 1
            if not 0 < n_seeds <= len(phrase) - 2:
                raise ValueError(
                    f"{notice} must allow fewer edits than its words have characters"
                )
            bounds = [len(phrase) * i // n_seeds for i in range(n_seeds + 1)]
            for start, end in pairwise(bounds):
                seed_positions[phrase[start:end]].append((notice_index, end - 1))
            pattern = regex.escape(phrase[1:-1])
            self.matchers.append(
                [regex.compile(f" ({pattern}){{e<={n}}} ") for n in range(n_seeds)]
            )
        self.seeds = ahocorasick.Automaton()
        for seed, positions in seed_positions.items():
            self.seeds.add_word(seed, positions)
        self.seeds.make_automaton()

    def _verified(self, normalized: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(edits, notice_index, start, end)`` for each verified match in ``normalized``."""
        seed_hits = self.seeds.iter(normalized)
        candidates = {
            (notice_index, end - offset)
            for end, positions in seed_hits
            for notice_index, offset in positions
        }
        for notice_index, start in candidates:
            max_edits = self.notices[notice_index].max_edits
            window_start = max(start - max_edits, 0)
            window = normalized[
                window_start : start + len(self.phrases[notice_index]) + max_edits
            ]
            for edits, matcher in enumerate(self.matchers[notice_index]):
                if match := matcher.search(window):
                    yield edits, notice_index, window_start + match.start() + 1, window_start + match.end() - 1
                    break

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        normalized = normalize_text(text, ALPHANUMERIC).decode()
        return normalized.count(" ") - 1, self._spans(
            text, sorted(self._verified(normalized))
        )

    def _spans(
        self, text: str, verified: list[tuple[int, int, int, int]]
    ) -> list[tuple]:
        """Map matches to offsets in ``text``, dropping any that overlap a better one of their notice."""
        if not verified:
            return []
        word_spans = [word.span() for word in _WORD.finditer(text)]
        normalized_starts = list(
            accumulate((end - start + 1 for start, end in word_spans), initial=1)
        )
        seen_keys, matches = set(), []
        for edits, notice_index, start, end in verified:
            word_indexes = range(
                bisect_right(normalized_starts, start) - 1,
                bisect_left(normalized_starts, end),
            )
            match_keys = {(notice_index, word_index) for word_index in word_indexes}
            if seen_keys.isdisjoint(match_keys):
                seen_keys |= match_keys
                notice = self.notices[notice_index]
                span = word_spans[word_indexes[0]][0], word_spans[word_indexes[-1]][1]
                matches.append(
                    (word_indexes[0], *span, notice.label, notice.phrase, edits)
                )
        return sorted(matches)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add the license notices found in each document. Requires no shuffle.

    Matches cover whole words, ignoring ASCII case and any ASCII punctuation or whitespace between
    words. When matches of the same notice overlap, the one with the fewest edits is kept, with
    ties broken by earliest position.

    ``n_words`` is the word count. ``notices`` lists the matches in text order: ``word``, the
    zero-based index of the first word; ``start`` and ``end``, a half-open span of code points in
    the text; ``label``; ``phrase``; and ``edits``.
    ``licenses`` contains the sorted distinct labels. ``score`` is the highest match similarity,
    ``1 - edits / length(phrase)``. If nothing matches, as with null or empty text, the lists are
    empty and the score is 0. Rows are scanned independently, regardless of length or id.
    """
    if not notices:
        raise ValueError("at least one notice is needed")
    scan = apply_row_udf(
        _NoticeMatcher(notices).scan,
        f"n_words long, found array<{_MATCH_SCHEMA}>",
        sanitize_text(),
    )
    similarities = F.transform(
        "scan.found", lambda match: 1 - match["edits"] / F.length(match["phrase"])
    )
    return unpack_row(
        docs.select(pack_row(), scan.alias("scan")),
        n_words=F.col("scan.n_words"),
        notices=F.col("scan.found"),
        licenses=F.array_sort(F.array_distinct("scan.found.label")),
        score=F.coalesce(F.array_max(similarities), F.lit(0.0)),
    )
