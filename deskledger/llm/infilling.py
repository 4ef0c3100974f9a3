"""Fill-in-the-middle (FIM) transformation: split a text in three and move the middle to the end.

Texts are split at the boundaries of units, such as lines. The ``regex`` library captures every
repetition of a group, so one full match of ``(unit)*`` gives the unit count and each end offset.
Split points and format are derived from a hash of the document id, so they are deterministic across
runs and partitionings. The formats follow Bavarian et al., "Efficient Training of Language Models
to Fill in the Middle" (2022).
"""

from __future__ import annotations

import hashlib
import struct
from dataclasses import dataclass
from itertools import permutations, product

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskledger.llm.batches import apply_row_udf
from deskledger.llm.frames import sanitize_text, with_struct_fields

LINE = r"[^\n]*\n|[^\n]+"
WORD = r"\S+\s*|\s+"
GRAPHEME = r"\X"
# The regex engine stores backtracking state per repetition and fails after a few million. An atomic
# group around each run of this many units discards that state while keeping every capture.
UNITS_PER_RUN = 4096

_RESULT_SCHEMA = (
    "n_units long, form string, prefix_chars long, middle_chars long, output string"
)


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for splitting and formatting texts.

    Attributes:
        unit: regex matching an indivisible unit of text.
        seed: hash seed; change it to get different split points, e.g. for a second epoch.
        percent: percentage of documents to transform.
        spm_percent: percentage of transformed documents that use suffix-prefix-middle order.
        sentinels: tokens inserted before the prefix, the suffix and the middle.
    """

    unit: str = LINE
    seed: int = 7
    percent: int = 100
    spm_percent: int = 50
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percent and spm_percent must lie between 0 and 100")
        if regex.fullmatch(self.unit, ""):
            raise ValueError("a unit must not be empty")
        # Nested or overlapping sentinels could combine with adjacent text into a spurious sentinel.
        are_nested = any(
            sentinel in other for sentinel, other in permutations(self.sentinels, 2)
        )
        has_overlap = any(
            other.startswith(sentinel[offset:])
            for sentinel, other in product(self.sentinels, repeat=2)
            for offset in range(1, len(sentinel))
        )
        if are_nested or has_overlap:
            raise ValueError("no sentinel may contain another, or end as one begins")


DEFAULT_INFILLING_CONFIG = InfillingConfig()


def _transform(
    key: str, text: str, units: regex.Pattern, config: InfillingConfig
) -> tuple:
    match = units.fullmatch(text)
    if match is None:
        return None, "plain", None, None, text
    unit_ends = match.ends(1)
    digest = hashlib.sha256(f"{config.seed}:{key}".encode()).digest()
    split_hash_a, split_hash_b, sample_hash, format_hash = struct.unpack_from(
        ">4I", digest
    )
    if (
        not text
        or sample_hash % 100 >= config.percent
        or any(s in text for s in config.sentinels)
    ):
        return len(unit_ends), "plain", None, None, text

    splits = sorted(
        (split_hash_a % (len(unit_ends) + 1), split_hash_b % (len(unit_ends) + 1))
    )
    start, end = (unit_ends[split - 1] if split else 0 for split in splits)
    parts = zip(
        config.sentinels, (text[:start], text[end:], text[start:end]), strict=True
    )
    prefix, suffix, middle = map("".join, parts)
    if format_hash % 100 < config.spm_percent:
        return len(unit_ends), "spm", start, end - start, suffix + prefix + middle
    return len(unit_ends), "psm", start, end - start, prefix + suffix + middle


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = DEFAULT_INFILLING_CONFIG
) -> DataFrame:
    """Add ``output``, ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars`` columns.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` or ``plain``. Plain rows keep the original
    text and have null lengths; otherwise lengths are in code points. Split points may coincide or
    fall at either end, so any part can be empty. No shuffle is required.

    Null text is treated as empty. Texts stay plain if they are empty, contain a sentinel, or are not
    fully matched by the unit pattern (in which case ``n_units`` is null). Each text is matched in
    full regardless of length, using about 100 bytes of memory per unit. A null id is hashed as an
    empty string, and duplicate rows produce identical output.
    """
    # Atomic groups prevent backtracking, so a text that cannot be matched fails in linear time.
    units = regex.compile(f"(?>((?>{config.unit})){{1,{UNITS_PER_RUN}}})*+")
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    result = apply_row_udf(
        lambda *row: _transform(*row, units, config),
        _RESULT_SCHEMA,
        key,
        sanitize_text(),
    )
    return with_struct_fields(docs, result)


def restore_text(
    output: Column, form: Column, config: InfillingConfig = DEFAULT_INFILLING_CONFIG
) -> Column:
    """Invert :func:`fill_in_middle`, locating the parts of ``output`` by their sentinels alone."""
    prefix_sentinel, suffix_sentinel, middle_sentinel = config.sentinels

    def extract_between(opening: str, closing: str) -> Column:
        return F.substring_index(F.substring_index(output, opening, -1), closing, 1)

    def reassemble(prefix_end: str, suffix_end: str) -> Column:
        middle = F.substring_index(output, middle_sentinel, -1)
        prefix = extract_between(prefix_sentinel, prefix_end)
        suffix = extract_between(suffix_sentinel, suffix_end)
        return F.concat(prefix, middle, suffix)

    return (
        F.when(form == "psm", reassemble(suffix_sentinel, middle_sentinel))
        .when(form == "spm", reassemble(middle_sentinel, prefix_sentinel))
        .otherwise(output)
    )
