"""Tests for secret scanning. All credentials are fake or published examples that grant no access."""

import re
import string
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.llm.checksums import is_base58check, is_bech32
from ledgerwatch.llm.credentials import (
    SECRET_RULES,
    SecretScanner,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents

SCANNER = SecretScanner(SECRET_RULES)

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
REFERENCE_RULES = [
    (
        "assign",
        rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = ["toKen", "secre", "ſecret", "API_KEY", "passwd", ": ", "AKIA", *'=" 𝄞\n']
FRAGMENTS += ["0123456789ab", "ABCDEF012345", "x", "akia"]


def forge_token(body):
    base62_digits = string.digits + string.ascii_uppercase + string.ascii_lowercase
    checksum = zlib.crc32(body.encode())
    return (
        "ghp_"
        + body
        + "".join(base62_digits[checksum // 62**n % 62] for n in reversed(range(6)))
    )


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_anchored_patterns_match_full_regex_scan(text):
    expected = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]

    assert SCANNER.spans(text) == sorted(expected, key=lambda span: span[1])


def test_github_token_requires_valid_checksum():
    token = forge_token("MadeUpForThisTestMadeUpForThis")

    assert SCANNER.spans(f"é {token}.") == [("forge_token", 2, 42)]
    assert SCANNER.spans(token.replace("Test", "Text")) == []


def test_checksums_accept_published_examples_and_reject_altered_ones():
    address = "3J98t1WpEZ73CNmQviecrnyiWrnqRhWNLy"
    bech32 = "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"

    assert is_base58check(address) and not is_base58check(address.replace("J", "K"))
    assert is_bech32(bech32.upper()) and not is_bech32(bech32.replace("z", "q"))


def test_jwt_requires_valid_header_and_pem_key_requires_body():
    jwt_suffix = ".e30." + "s" * 20
    pem_template = "-----BEGIN {0} KEY-----\n{1}\n-----END {0} KEY-----"
    texts = ["eyJhbGciOiJub25lIn0" + jwt_suffix, "eyJub3RoaW5nIjoxfQ" + jwt_suffix]
    texts += [pem_template.format("PRIVATE", body) for body in ("Zz" * 40, "...")]

    kinds = [[kind for kind, *_ in SCANNER.spans(text)] for text in texts]
    assert kinds == [["web_token"], [], ["private_key"], []]


def test_scans_and_redacts_secrets_at_end_of_long_documents(spark):
    long_text = "ü " * 100_000 + "token=" + "ab" * 12 + " end"
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, long_text, long_text]).selectExpr(
        "*", "1 AS secrets"
    )

    spans = [("assign", 200_000, 200_030), ("hex", 200_006, 200_030)]
    assert (
        collect_sorted_by_id(scan_secrets(docs_df), "secrets")
        == [[]] * len(EDGE_CASE_TEXTS) + [spans] * 2
    )
    assert (
        collect_sorted_by_id(redact_secrets(docs_df), "text")
        == EDGE_CASE_TEXTS + [long_text[:200_000] + "[SECRET] end"] * 2
    )
    assert scan_secrets(docs_df.filter("doc_id < 0")).collect() == []
