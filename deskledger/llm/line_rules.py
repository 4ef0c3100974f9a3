"""Line-level quality filtering: remove failing lines, then flag documents that lost too much text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskledger.llm.batches import apply_row_udf
from deskledger.llm.frames import let, sanitize_text, with_struct_fields

LineRule = Callable[[Column], Column]

# Longer lines are treated as paragraphs and are not removed just for containing a boilerplate
# phrase or lacking final punctuation.
SHORT_LINE_CHARS = 160
MAX_NOISE_SHARE = 0.1
MAX_MENU_ENTRY_CHARS = 25

# Sentence terminators in Latin, CJK, Arabic and Indic scripts.
_SENTENCE_END = "[.!?…。！？؟।]"
# Labels of web page UI controls, matched against the whole line.
_CONTROLS = (
    "home|menu|search|log ?in|log ?out|sign (?:in|up)|register|next(?: page)?|previous(?: page)?"
    "|back to top|skip to (?:main )?content|read more|share(?: this)?|contact us|about us"
)
# Boilerplate phrases from legal footers, consent banners and placeholder text.
_STOCK_PHRASES = (
    "all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
    "|privacy policy|cookie policy|(?:use|uses|use of|accept) cookies|terms of (?:use|service)"
    "|enable javascript|subscribe to our newsletter|lorem ipsum|^©|^copyright (?:©|\\(c\\)|\\d{4})"
)


def lacks_punctuation(line: Column, short_chars: int = SHORT_LINE_CHARS) -> Column:
    """Flag short lines without final punctuation and long lines with no sentence terminator."""
    return ~F.when(F.length(line) > short_chars, line.rlike(_SENTENCE_END)).otherwise(
        line.rlike(f"(?:{_SENTENCE_END}|:)[\"'”’»)\\]\\s]*+$")
    )


def has_noisy_punctuation(line: Column) -> Column:
    """Flag lines with a high proportion of symbols and repeated ``!`` or ``?``."""
    noise = F.regexp_extract_all(line, F.lit("[#*$%&|<>{}~^!?]{2,}+|[#*|<>{}~^]"), 0)
    return F.length(F.concat_ws("", noise)) > MAX_NOISE_SHARE * F.length(line)


def is_navigation(line: Column) -> Column:
    """Flag lines that consist of short delimited menu entries or a single UI control label."""
    n_entries = F.regexp_count(line, F.lit(" [|>›·•/] ")) + 1
    is_menu = (n_entries > 2) & (F.length(line) <= MAX_MENU_ENTRY_CHARS * n_entries)
    return is_menu | line.rlike(f"(?i)^\\s*+(?:{_CONTROLS})[\\s.…>»]*+$")


def is_boilerplate(line: Column, short_chars: int = SHORT_LINE_CHARS) -> Column:
    """Flag short lines that contain a boilerplate phrase."""
    return (F.length(line) <= short_chars) & F.lower(line).rlike(_STOCK_PHRASES)


def line_rules(short_chars: int = SHORT_LINE_CHARS) -> Mapping[str, LineRule]:
    """Return the rules in order, treating lines over ``short_chars`` characters as paragraphs.

    Increasing ``short_chars`` removes longer consent banners, but also prose that mentions a
    boilerplate phrase.
    """
    return {
        "navigation": is_navigation,
        "boilerplate": partial(is_boilerplate, short_chars=short_chars),
        "noisy_punctuation": has_noisy_punctuation,
        "no_punctuation": partial(lacks_punctuation, short_chars=short_chars),
    }


LINE_RULES = line_rules()


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = 0.3,
) -> DataFrame:
    """Remove lines that violate a rule, and flag documents that lose too much text.

    Adds ``clean_text``; ``removed_lines``, with each line's zero-based index and first violated
    rule; ``lost_share``, the fraction of characters removed, excluding newlines; and ``kept``,
    true if some text remains and ``lost_share`` is at most ``max_lost_share``. Requires no shuffle.

    Blank lines pass all rules. Null, empty and blank texts have nothing removed and ``kept`` set
    to false. Rows are evaluated independently, regardless of length or id, so duplicate rows get
    the same result.
    """

    def evaluate_line(line: Column, index: Column) -> Column:
        violated_rule = F.when(~line.rlike("\\S"), F.lit(None).cast("string"))
        for name, rule in rules.items():
            violated_rule = violated_rule.when(rule(line), name)
        return F.struct(
            index.alias("line"), violated_rule.alias("rule"), line.alias("text")
        )

    def build_result(lines: Column) -> Column:
        failed = F.filter(lines, lambda line: line["rule"].isNotNull())
        clean_text = F.array_join(
            F.filter(lines, lambda line: line["rule"].isNull())["text"], "\n"
        )
        removed_chars, total_chars = (
            F.length(F.array_join(subset["text"], "")) for subset in (failed, lines)
        )
        lost_share = removed_chars / F.greatest(total_chars, F.lit(1))
        return F.struct(
            clean_text.alias("clean_text"),
            F.transform(failed, lambda line: line.dropFields("text")).alias(
                "removed_lines"
            ),
            lost_share.alias("lost_share"),
            ((lost_share <= max_lost_share) & clean_text.rlike("\\S")).alias("kept"),
        )

    return with_struct_fields(
        docs,
        let(F.transform(F.split(sanitize_text(), "\n"), evaluate_line), build_result),
    )


def _compute_word_stats(text: str) -> tuple[int, int, int, int, int]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_indexes = set()
    if len(counts) < len(trigrams):
        for start, trigram in enumerate(trigrams):
            if counts[trigram] > 1:
                repeated_indexes.update((start, start + 1, start + 2))
    n_whitespace = len(data) - sum(map(len, words))
    n_symbols = len(data) - len(data.translate(None, b"#*$%&|<>"))
    return (
        len(words),
        len(text) - n_whitespace,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indexes),
    )


def add_word_statistics(docs: DataFrame) -> DataFrame:
    """Add word statistics, tokenizing on ASCII whitespace. All are 0 for null or empty text.

    Adds ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``, the number
    of ``#*$%&|<>`` characters; ``n_dup_lines``, the number of non-blank lines that duplicate an
    earlier line; and ``n_repeat_words``, the number of words covered by a repeated trigram.
    """
    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return with_struct_fields(
        docs, apply_row_udf(_compute_word_stats, schema, sanitize_text())
    )
