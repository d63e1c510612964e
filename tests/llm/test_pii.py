"""All PII in these tests is synthetic or a published example that belongs to no real person."""

import ipaddress
import re
from datetime import date, datetime, timedelta
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from ledgerwatch.llm.feistel import FeistelCipher
from ledgerwatch.llm.pii import pseudonymise
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    has_python_operator,
)
from tests.support import get_physical_plan

KEY = "a key for the tests"


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban):
    compact = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


VALID_PII_CASES = [
    ("email", "Jo.Doe+7@mail.example.org", lambda value: value.endswith(".org")),
    ("card", "4111111111111111", passes_luhn),
    ("card", "4111 1111 1111 1111", passes_luhn),
    ("card", "3782-822463-10005", passes_luhn),
    ("iban", "GB82 WEST 1234 5698 7654 32", passes_mod_97),
    ("iban", "DE89370400440532013000", passes_mod_97),
    ("ssn", "078-05-1120", re.compile(r"(?!000|666|9)\d+-(?!00)\d+-(?!0000)").match),
    ("phone", "+1 (212) 555-0147", re.compile(r"\+1 \([2-9]\d\d\) [2-9]").match),
    ("phone", "212.555.0147", re.compile(r"[2-9]\d\d\.[2-9]").match),
    ("phone", "+44 20 7946 0958", lambda value: value.startswith("+44 ")),
    ("ip", "192.0.2.33", ipaddress.ip_address),
    ("date", "2024-02-29", date.fromisoformat),
    ("date", "2024/02/29", lambda value: datetime.strptime(value, "%Y/%m/%d")),
    ("date", "29.02.2024", lambda value: datetime.strptime(value, "%d.%m.%Y")),
    ("date", "02/29/2024", lambda value: datetime.strptime(value, "%m/%d/%Y")),
    ("date", "13/02/2024", lambda value: datetime.strptime(value, "%d/%m/%Y")),
    ("email", "josé.78@example.org", lambda value: not value.startswith("jos")),
]
INVALID_PII_TEXT = "4111111111111112, DE89370400440532013001, 666-05-1120, 2023-02-29, 1.2.3.4.5, 1.2.3.456"


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", text)))


@pytest.fixture(scope="module")
def pseudonyms(spark):
    docs = documents(
        spark, [f"Ü: {value}, then\n{value}." for _, value, _ in VALID_PII_CASES]
    )
    return collect_sorted_by_id(pseudonymise(docs, KEY), "text", "pii")


def test_feistel_cipher_is_invertible_permutation(spark):
    radices = lit([3, 10, 1, 7])
    domain = [
        list(symbols) for symbols in product(range(3), range(10), range(1), range(7))
    ]
    df = spark.createDataFrame(list(enumerate(domain)), "id int, old array<int>")
    df = df.withColumn("new", FeistelCipher(KEY, "t")(df.old, radices))
    df = df.withColumn("other", FeistelCipher("another key", "t")(df.old, radices))
    df = df.withColumn("back", FeistelCipher(KEY, "t", backwards=True)(df.new, radices))
    encrypted, other_encrypted, decrypted = map(
        list, zip(*collect_sorted_by_id(df, "new", "other", "back"))
    )

    assert sorted(encrypted) == decrypted == domain
    assert sum(a == b for a, b in zip(encrypted * 2, domain + other_encrypted)) < 10


def test_pseudonyms_are_valid_and_preserve_format(pseudonyms):
    for (kind, value, is_valid), (text, (first, second)) in zip(
        VALID_PII_CASES, pseudonyms
    ):
        pseudonym = first.pseudonym

        assert first == second and first.kind == kind
        assert text == f"Ü: {pseudonym}, then\n{pseudonym}."
        assert (
            pseudonym != value
            and shape(pseudonym) == shape(value)
            and is_valid(pseudonym)
        )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    mapping = {
        value: pii[0].pseudonym
        for (_, value, _), (_, pii) in zip(VALID_PII_CASES, pseudonyms)
    }

    assert (
        mapping["4111 1111 1111 1111"].replace(" ", "") == mapping["4111111111111111"]
    )
    assert re.findall(r"\d+", mapping["+1 (212) 555-0147"])[1:] == mapping[
        "212.555.0147"
    ].split(".")
    assert mapping["29.02.2024"].split(".")[::-1] == mapping["2024-02-29"].split("-")


def test_pseudonymisation_is_reversible_with_key(spark):
    days = [date(1900, 1, 1) + timedelta(offset) for offset in range(0, 73_049, 184)]
    texts = [
        " and ".join(value for _, value, _ in VALID_PII_CASES),
        " ".join(f"{day}T10:00" for day in days),
    ]
    masked = collect_sorted_by_id(pseudonymise(documents(spark, texts), KEY), "text")

    assert len(set(masked[1].split()) - set(texts[1].split())) > 0.9 * len(days)
    assert (
        collect_sorted_by_id(
            pseudonymise(documents(spark, masked), KEY, backwards=True), "text"
        )
        == texts
    )


def test_detects_iban_regardless_of_trailing_text(spark):
    iban = "BE68 5390 0754 7034"
    suffixes = ["", " 100 EUR", " 2024", " BANK"]
    docs = documents(spark, [iban + suffix for suffix in suffixes])
    pseudonym, *with_suffix = collect_sorted_by_id(pseudonymise(docs, KEY), "text")

    assert pseudonym != iban and with_suffix == [
        pseudonym + suffix for suffix in suffixes[1:]
    ]


def test_detects_card_between_other_four_digit_groups(spark):
    card = "4111 1111 1111 1111"
    templates = ["{}", "2024 {}", "1999 0042 {} 2027", "{} 0427"]
    texts = [template.format(card) for template in templates]
    masked = collect_sorted_by_id(pseudonymise(documents(spark, texts), KEY), "text")

    assert masked[0] != card and masked == [
        template.format(masked[0]) for template in templates
    ]
    assert (
        collect_sorted_by_id(
            pseudonymise(documents(spark, masked), KEY, backwards=True), "text"
        )
        == texts
    )


@pytest.mark.parametrize(
    "value, frames",
    [
        ("4111 1111 1111 1111", ["id AB12 {}", "ref 4000 {}", "{0} {0}"]),
        ("4111111111111111", ["card_{}", "{}_visa", "番号{}です"]),
    ],
)
def test_detects_pii_regardless_of_surrounding_text(spark, value, frames):
    docs = documents(spark, [template.format(value) for template in ["{}", *frames]])
    pseudonym, *with_context = collect_sorted_by_id(pseudonymise(docs, KEY), "text")

    assert pseudonym != value and with_context == [
        template.format(pseudonym) for template in frames
    ]


def test_uncommon_formats_are_preserved_and_round_trip(spark):
    patterns = {
        "john@münchen.de": r"[a-z]{4}@[a-z]ü[a-z]{5}\.de",
        "иван@example.com": r"(?!иван)[а-яё]{4}@[a-z]{7}\.com",
        "+49 (0)30 123456789": r"\+49 \(0\)3\d \d{9}",
        "gb82 west 1234 5698 7654 32": r"gb\d\d west( \d{4}){3} \d\d",
        "2001:db8::8a2e:370:7334": r"2001:\w{3}::\w{4}:\w{3}:\w{4}",
        "2001:0DB8:0:0:0:8A2E:0370:7334": r"2001:0[0-9A-F]{3}:0:0:0:[0-9A-F:]{14}",
    }
    masked = collect_sorted_by_id(pseudonymise(documents(spark, patterns), KEY), "text")

    assert all(
        new != old and re.fullmatch(patterns[old], new)
        for old, new in zip(patterns, masked)
    )
    assert (
        passes_mod_97(masked[3])
        and len(set(map(ipaddress.ip_address, masked[4:]))) == 1
    )
    assert collect_sorted_by_id(
        pseudonymise(documents(spark, masked), KEY, backwards=True), "text"
    ) == list(patterns)


def test_pseudonyms_match_reference_implementation_across_date_formats(spark):
    def encrypt(tweak, symbols, radices):
        secret = sha256(f"{tweak}\0{KEY}".encode()).hexdigest()
        for round_index in range(10):
            message = ",".join(
                map(
                    str,
                    [secret, round_index, len(symbols), *symbols[round_index % 2 :: 2]],
                )
            )
            seed = xxh64_intdigest(sha256(message.encode()).hexdigest().encode(), 42)
            for pos in range(1 - round_index % 2, len(symbols), 2):
                shift = xxh64_intdigest(pos.to_bytes(4, "little"), seed)
                symbols[pos] = (symbols[pos] + shift - (shift >> 63 << 64)) % radices[
                    pos
                ]
        return symbols

    def encrypt_date(day, epoch=date(1900, 1, 1)):
        is_unambiguous = day.day > 12
        while True:
            high, low = encrypt(
                "date", list(divmod((day - epoch).days, 4297)), [17, 4297]
            )
            if (
                (day := epoch + timedelta(high * 4297 + low)).day > 12
            ) == is_unambiguous:
                return day

    def append_check_digit(payload):
        return next(filter(passes_luhn, (f"{payload}{digit}" for digit in range(10))))

    days = [date(1985, 1, 1) + timedelta(offset) for offset in range(0, 270, 7)]
    payloads = [f"41{7**i % 10**13:013}" for i in range(len(days))]
    texts = [
        f"{append_check_digit(payload)} on {d} or {d.month}/{d.day}/{d.year} or {d.day}.{d.month}.{d.year}"
        + f" or {d:%d/%m/%Y}" * (d.day > 12)
        for d, payload in zip(days, payloads)
    ]
    result = collect_sorted_by_id(pseudonymise(documents(spark, texts), KEY), "pii")

    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%d/%m/%Y"]
    for day, payload, (card, *dates) in zip(days, payloads, result):
        account = encrypt("card", list(map(int, payload[2:])), [10] * 13)
        assert card.pseudonym == append_check_digit("41" + "".join(map(str, account)))
        parsed = [
            datetime.strptime(pii.pseudonym, fmt).date()
            for pii, fmt in zip(dates, date_formats)
        ]
        assert parsed == [encrypt_date(day)] * (3 + (day.day > 12))


def test_month_name_dates_are_consistent_with_numeric_dates(spark):
    def format_date_variants(d, month_format="%b"):
        return f"{d}; {d:%B} {d.day}, {d:%Y}; {d:{month_format}} {d.day}, {d:%Y}; {d.day} {d:%B %Y}"

    days = [date(1984, 1, 1) + timedelta(offset) for offset in range(0, 366, 11)]
    invalid_dates = "February 30, 2023, 0 May 1990, in May 1990"
    docs = documents(spark, [*map(format_date_variants, days), invalid_dates])
    *masked, unchanged = collect_sorted_by_id(pseudonymise(docs, KEY), "text")

    masked_days = [date.fromisoformat(text[:10]) for text in masked]
    # "May" is the same when abbreviated, so it is treated as a full month name.
    month_formats = ["%B" if day.month == 5 else "%b" for day in days]
    assert (
        masked == list(map(format_date_variants, masked_days, month_formats))
        and unchanged == invalid_dates
    )
    assert all(old != new for old, new in zip(days, masked_days))


def test_day_first_dates_stay_unambiguous_and_round_trip(spark):
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(500)]
    text = " ".join(f"{day:%d/%m/%Y}" for day in days if day.day > 12)
    (masked,) = collect_sorted_by_id(
        pseudonymise(documents(spark, [text]), KEY), "text"
    )

    assert all(
        datetime.strptime(value, "%d/%m/%Y").day > 12 for value in masked.split()
    )
    assert sum(old == new for old, new in zip(text.split(), masked.split())) < 3
    assert collect_sorted_by_id(
        pseudonymise(documents(spark, [masked]), KEY, backwards=True), "text"
    ) == [text]


def test_non_pii_text_is_unchanged_and_plan_has_no_python_operators(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        INVALID_PII_TEXT,
        INVALID_PII_TEXT,
        "7" * 50_000 + " a." * 20_000 + "@",
    ]
    docs = documents(spark, texts).selectExpr("*", "'x' AS n_pii", "3 AS original")
    result = pseudonymise(docs, KEY)

    assert collect_sorted_by_id(result, "text", "n_pii", "pii", "original") == [
        (t, 0, [], 3) for t in texts
    ]
    assert not has_python_operator(get_physical_plan(result))
    assert result.filter("doc_id < 0").collect() == []
