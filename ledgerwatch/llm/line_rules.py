"""Quality rules that filter a document line by line and reject it if too little text remains."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    split,
    transform,
    try_divide,
    when,
)

from ledgerwatch.llm.expressions import let, make_struct, total
from ledgerwatch.llm.frames import pack_columns, unpack_columns
from ledgerwatch.llm.tasks import make_scalar_udf
from ledgerwatch.llm.words import WHITESPACE_CHARS, null_to_empty

REPEAT_WINDOW = 8

# Phrases typical of website boilerplate, such as legal and cookie notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

# Link and button labels, matched only when they make up the entire line.
NAVIGATION_PHRASES = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "contact us",
    "about us",
    "next",
    "previous",
    "read more",
    "back to top",
    "skip to content",
)

_COUNTS_SCHEMA = "n_words bigint, word_chars bigint, n_repeat_words bigint"


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds.

    Attributes:
        max_symbol_share: Maximum fraction of a line's characters that may be symbols, `!` or `?`.
        min_bare_chars: Minimum length of a line that has no sentence punctuation.
        max_item_chars: A line with separators is a menu if its average item length is below this.
        max_notice_chars: Lines longer than this are exempt from the boilerplate check.
        max_lost_share: Maximum fraction of a document's text that may be in failing lines.
        min_words, max_repeat_percent: Base thresholds, applied to the document before cleaning.
    """

    max_symbol_share: float = 0.15
    min_bare_chars: int = 20
    max_item_chars: int = 30
    max_notice_chars: int = 200
    max_lost_share: float = 0.4
    min_words: int = 20
    max_repeat_percent: int = 30
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation: tuple[str, ...] = NAVIGATION_PHRASES

    def fault(self, line: Column) -> Column:
        """Return the name of the first rule the line violates, or null. Blank lines always pass."""
        return (
            when(~_has_word(line), lit(None))
            .when(self._is_navigation(line), "navigation")
            .when(self._is_boilerplate(line), "boilerplate")
            .when(self._has_bad_punctuation(line), "punctuation")
            .when(_is_repetitive(line), "stutter")
        )

    def _is_navigation(self, line: Column) -> Column:
        separator_count = regexp_count(line, lit(r"[|•·]| [>»›/] "))
        is_menu = let(
            separator_count,
            lambda n: (n >= 2) & (length(line) < self.max_item_chars * n),
        )
        label = lower(btrim(line, lit(" \t\r<>«»[]")))
        return is_menu | (
            (length(line) < self.max_item_chars) & label.isin(*self.navigation)
        )

    def _is_boilerplate(self, line: Column) -> Column:
        def contains_phrase(lowered: Column) -> Column:
            return reduce(
                lambda a, b: a | b, map(lowered.contains, self.boilerplate), lit(False)
            )

        return (length(line) <= self.max_notice_chars) & let(
            lower(line), contains_phrase
        )

    def _has_bad_punctuation(self, line: Column) -> Column:
        symbol_count = regexp_count(line, lit(r"[#*$%&|<>{}~^!?]"))
        is_noisy = symbol_count > greatest(length(line) * self.max_symbol_share, lit(2))
        is_fragment = (length(line) < self.min_bare_chars) & ~line.rlike(
            "[.!?:;…。！？]"
        )
        return is_noisy | is_fragment


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove lines of `text` that violate a rule, and flag each document as kept or rejected.

    Each row is evaluated independently and in full, including duplicates, and empty input gives an
    empty result. Null text is treated as empty and therefore rejected. Output columns overwrite
    input columns of the same name.

    Returns:
        The input rows with these columns added:

        - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an
          earlier one) and `n_repeat_words` (words covered by an 8-gram that occurs more than once).
        - `base_failed`: the document has too few words or too many repeated words.
        - `cleaned_text`, `line_faults` (the rule each removed line violated) and `lost_share`.
        - `kept`: the document meets the base thresholds and is within `max_lost_share`.
    """
    text = null_to_empty("original.text")
    word_stats = make_scalar_udf(lambda: _compute_word_stats, _COUNTS_SCHEMA)(
        null_to_empty("text").cast("binary")
    )
    checked_lines = transform(
        split(text, "\n"), lambda line: make_struct(line=line, fault=rules.fault(line))
    )
    # Wrapping in a generator evaluates the line rules only once, regardless of downstream filters.
    checked_df = pack_columns(docs, word_stats.alias("counts")).withColumn(
        "lines", explode(array(checked_lines))
    )

    failed_lines = F.filter("lines", lambda line: line.fault.isNotNull())
    valid_lines = F.filter("lines", lambda line: line.fault.isNull())
    non_blank_lines = F.filter(col("lines.line"), _has_word)
    lost_share = coalesce(
        try_divide(_total_chars(failed_lines), _total_chars(col("lines"))), lit(0.0)
    )
    n_words = col("counts.n_words")
    n_repeat_words = col("counts.n_repeat_words")
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    results = {
        "n_words": n_words,
        "word_chars": col("counts.word_chars"),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")).cast("bigint"),
        "n_dup_lines": let(non_blank_lines, _count_duplicates).cast("bigint"),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "cleaned_text": array_join(valid_lines.line, "\n"),
        "line_faults": failed_lines.fault,
        "lost_share": lost_share,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
    }
    return unpack_columns(checked_df, results)


def _is_repetitive(line: Column) -> Column:
    """Check whether most of a line consists of words repeated four or more times in a row."""
    remainder = regexp_replace(line, r"(?<![^ ])([^ ]++)(?: \1(?![^ ])){3,64}+", "")
    return 2 * length(remainder) < length(line)


def _has_word(line: Column) -> Column:
    return line.rlike(f"[^{WHITESPACE_CHARS}]")


def _total_chars(lines: Column) -> Column:
    return total(transform(lines, lambda line: length(line.line)))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _compute_word_stats(text: bytes) -> tuple[int, int, int]:
    words = text.split()
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    n_repeat_words = covered_end = 0
    if len(ngram_counts) < len(ngrams):
        for start, ngram in enumerate(ngrams):
            if ngram_counts[ngram] > 1:
                n_repeat_words += start + REPEAT_WINDOW - max(start, covered_end)
                covered_end = start + REPEAT_WINDOW
    return len(words), len(b"".join(words).decode(errors="replace")), n_repeat_words
