"""Secret detection: an Aho-Corasick prefilter, regexes anchored at its hits, then checksums."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame

from ledgerwatch.llm.checksums import (
    has_crc32_suffix,
    has_jose_header,
    is_base58check,
    is_bech32,
)
from ledgerwatch.llm.tasks import make_scalar_udf
from ledgerwatch.llm.words import null_to_empty

Span = tuple[str, int, int]

# The automaton's input is lowercased, with every hex digit mapped to 0. One keyword therefore
# covers all case variants, and even a bare hex string can be found by keyword.
_FOLD_TABLE = bytes(
    ord("0") if chr(code) in string.hexdigits else code
    for code in bytes(range(256)).lower()
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. Matches are leftmost and non-overlapping.

    Attributes:
        keywords: A match must start with one of these, ignoring case and treating all hex digits
            as equal.
        pattern: Regex to match. If it has a group named `secret`, only that group is validated.
        min_length, is_valid: Matches whose secret is too short or fails validation are dropped.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    is_valid: Callable[[str], bool] = bool


# Published formats of common credentials.
SECRET_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]+", min_length=24),
    SecretRule(
        "forge_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"\b(gh[pousr]|npm)_[A-Za-z0-9]{36}\b",
        is_valid=has_crc32_suffix,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv", "tprv"),
        r"\b[xyzt]prv[1-9A-HJ-NP-Za-km-z]{107}\b",
        is_valid=is_base58check,
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        is_valid=is_bech32,
    ),
    SecretRule(
        "web_token",
        ("eyJ",),
        r"(?<![\w-])eyJ[\w-]{8,}\.[\w-]+\.[\w-]{16,}",
        is_valid=has_jose_header,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----(?P<secret>[A-Za-z0-9+/=\s]+)-----END \1-----",
        min_length=48,
    ),
)


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of every secret in `text`.

    Positions are zero-based code point offsets, with `end` exclusive. Spans are sorted by start,
    then by rule order; spans of different kinds may overlap. Rows are scanned independently,
    including duplicates, and empty input produces an empty result. Null or empty text has no
    secrets, and an existing `secrets` column is overwritten.
    """
    scan_udf = make_scalar_udf(
        lambda: SecretScanner(rules).spans,
        "array<struct<kind:string,start:int,end:int>>",
    )
    return docs.withColumn("secrets", scan_udf(null_to_empty("text")))


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES
) -> DataFrame:
    """Replace each secret in `text` with `[SECRET]`, merging overlaps and preserving nulls."""
    return docs.withColumn(
        "text", make_scalar_udf(lambda: SecretScanner(rules).redacted, "string")("text")
    )


class SecretScanner:
    """Finds the keywords of all rules in one pass, then runs each regex only at its hits."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_ids_by_keyword = defaultdict(set)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[_fold_text(keyword)].add(rule_id)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword), sorted(rule_ids)))
        self._keywords.make_automaton()

    def spans(self, text: str) -> list[Span]:
        starts_by_rule = defaultdict(list)
        for last_index, (length, rule_ids) in self._keywords.iter(_fold_text(text)):
            for rule_id in rule_ids:
                starts_by_rule[rule_id].append(last_index + 1 - length)

        matches = []
        for rule_id, starts in starts_by_rule.items():
            rule = self._rules[rule_id]
            pattern = self._patterns[rule_id]
            cursor = 0
            for start in sorted(starts):
                if start >= cursor and (match := pattern.match(text, start)):
                    cursor = match.end()
                    secret = match.groupdict().get("secret", match[0])
                    if len(secret) >= rule.min_length and rule.is_valid(secret):
                        matches.append((start, rule_id, cursor))
        return [
            (self._rules[rule_id].kind, start, end)
            for start, rule_id, end in sorted(matches)
        ]

    def redacted(self, text: str | None) -> str | None:
        if text is None:
            return None
        pieces, cursor = [], 0
        for _, start, end in self.spans(text):
            if start >= cursor:
                pieces += [text[cursor:start], "[SECRET]"]
            cursor = max(cursor, end)
        return "".join([*pieces, text[cursor:]])


def _fold_text(text: str) -> str:
    """Normalise text for keyword matching, preserving code point offsets."""
    return text.encode("ascii", "replace").translate(_FOLD_TABLE).decode("ascii")
