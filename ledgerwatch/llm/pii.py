"""Pseudonyms for personal data that keep its format, in built-in functions only.

Each kind of value has a pattern, a validation and a keyed permutation of its valid values. So a
pseudonym is valid too, different values never merge, and equal values get the same pseudonym in
every document without any table of them.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_format,
    datediff,
    dayofmonth,
    element_at,
    flatten,
    floor,
    format_string,
    greatest,
    instr,
    lit,
    lower,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    substring,
    transform,
    try_to_date,
    when,
    zip_with,
)

from ledgerwatch.llm.expressions import let, make_struct, total
from ledgerwatch.llm.feistel import FeistelCipher
from ledgerwatch.llm.frames import expand_struct

# The days of the years 1900 to 2099 number 17 times 4297.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)

# After so many steps, fewer than one walk in 10**27 has not yet come to a day that it may stop at.
_MAX_CYCLE_WALK_STEPS = 128

# The countries whose IBANs have each length, from the ISO 13616 registry.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# A character of an email address is replaced by one of the same alphabet.
ALPHABETS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
    "АБВГДЕЁЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
)

MAX_MATCH_LENGTH = 640
"""No value is longer, together with what its pattern looks at after it."""

# A value stands apart from letters and digits, but a date may run on into a time.
_START = "(?<![A-Za-z0-9])"
_END = r"(?:(?![A-Za-z0-9])|(?=T\d\d:))"

_LETTERS = r"A-Za-z\p{IsLatin}\p{IsCyrillic}\p{IsGreek}"
_EMAIL_LOCAL_PART = rf"(?!\.)[\d_.%+\-{_LETTERS}]{{1,64}}+"
_DOMAIN = rf"(?:[\d\-{_LETTERS}]{{1,63}}\.){{1,8}}[{_LETTERS}]{{2,24}}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# Global and local unicast addresses, with eight groups or with "::" for those that are zero.
_HEXTET = r"\p{XDigit}{1,4}"
_IPV6 = (
    r"(?<!\p{XDigit}{4}:|::)(?=[\p{XDigit}:]{0,38}\d)(?i:[23]\p{XDigit}|f[cde])\p{XDigit}{2}"
    rf"(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,6}}::(?:{_HEXTET}(?::{_HEXTET}){{0,5}})?)"
)

# In a longer row of groups, a card starts at the first that begins like a network's numbers.
_GROUPED_CARD_NUMBER = (
    r"(?:(?=2[2-7]|[3-6])|(?!(?:\d{4}[ -]){4}\d{4}(?!\w)))\d{4}(?:[ -]\d{4}){3}"
)

_YEAR = r"(?:19|20)\d\d"
_LOW = "(?:1[0-2]|0?[1-9])"
_HIGH = r"(?:1[3-9]|[23]\d)"
_MONTHS = "January February March April May June July August September October November December"
_MONTH = f"(?:{'|'.join(_MONTHS.split())})"
_SHORT_MONTH = f"(?:{'|'.join(month[:3] for month in _MONTHS.split())})"

# Notations of dates and their patterns. The first that fits counts, so "May" is a full name.
DATE_FORMATS = {
    "yyyy-MM-dd": rf"{_YEAR}-[01]\d-[0-3]\d",
    "yyyy/MM/dd": rf"{_YEAR}/[01]\d/[0-3]\d",
    "dd.MM.yyyy": rf"[0-3]\d\.[01]\d\.{_YEAR}",
    "MM/dd/yyyy": rf"(?:0\d|1[0-2])/[0-3]\d/{_YEAR}",
    "dd/MM/yyyy": rf"{_HIGH}/[01]\d/{_YEAR}",
    "d.M.yyyy": rf"[0-3]?\d\.{_LOW}\.{_YEAR}",
    "M/d/yyyy": rf"{_LOW}/[0-3]?\d/{_YEAR}",
    "d/M/yyyy": rf"{_HIGH}/\d/{_YEAR}",
    "MMMM d, yyyy": rf"{_MONTH} [0-3]?\d, {_YEAR}",
    "MMM d, yyyy": rf"{_SHORT_MONTH} [0-3]?\d, {_YEAR}",
    "d MMMM yyyy": rf"[0-3]?\d {_MONTH} {_YEAR}",
    "d MMM yyyy": rf"[0-3]?\d {_SHORT_MONTH} {_YEAR}",
}


@dataclass(frozen=True)
class PiiType:
    """One format of personal data.

    Attributes:
        pattern: A Java regular expression without capturing groups. A match has a digit or `@`,
            and stays within `MAX_LENGTH`.
        pseudonym: The replacement for a match under a permutation; null if it is not valid.
    """

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _pseudonymise_email(value: Column, permute: FeistelCipher) -> Column:
    """Letters stay letters of the same script and case, and digits digits.

    Letters with accents and the top-level domain stay as they are.
    """

    def replace(characters: Column) -> Column:
        radices = transform(characters, lambda c: F.length(_get_alphabet(c)))
        symbols = transform(characters, lambda c: instr(_get_alphabet(c), c) - 1)
        new = zip_with(
            characters,
            permute(symbols, radices),
            lambda c, n: substring(_get_alphabet(c), n + 1, 1),
        )
        return concat(array_join(new, ""), regexp_extract(value, r"\.[^.]+$", 0))

    return let(split(regexp_replace(value, r"\.[^.]+$", ""), ""), replace)


def _pseudonymise_card(value: Column, permute: FeistelCipher) -> Column:
    """The first two digits, which name the network, stay; the Luhn check digit is made anew."""

    def replace(digits: Column) -> Column:
        body = F.slice(digits, 1, size(digits) - 1)
        new_body = concat(
            F.slice(body, 1, 2), _permute_digits(_drop_first(body, 2), permute)
        )
        new = let(new_body, lambda new: array_append(new, _luhn_check_digit(new)))
        return when(
            _luhn_check_digit(body) == element_at(digits, -1),
            _replace_digits(value, new),
        )

    return let(_extract_digits(value), replace)


def _pseudonymise_iban(value: Column, permute: FeistelCipher) -> Column:
    """The country and any letters stay; the two check digits are made anew."""

    def checked(unchecked: Column) -> Column:
        return overlay(unchecked, format_string("%02d", 98 - _mod_97(unchecked)), 3)

    zeros = lit([0, 0]).cast("array<bigint>")
    account = _permute_digits(_drop_first(_extract_digits(value), 2), permute)
    is_valid = (_mod_97(value) == 1) & substring(value, 3, 2).between("02", "98")
    return when(is_valid, let(_replace_digits(value, concat(zeros, account)), checked))


def _build_iban_pattern() -> str:
    """An IBAN ends at its country's length, or a number or word after it would spoil its check."""
    shapes = []
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items():
        groups, rest = divmod(length - 4, 4)
        last = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        country = countries.replace(" ", "|")
        shapes.append(rf"(?:{country})\d\d(?: ?[A-Z0-9]{{4}}){{{groups}}}{last}")
    any_length = r"[A-Z]{2}..(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3}|[A-Z0-9]{1,3})?"
    return rf"(?=[A-Za-z]{{2}}\d\d)(?:(?i:{'|'.join(shapes)})|{any_length})"


def _pseudonymise_ssn(value: Column, permute: FeistelCipher) -> Column:
    """Areas run from 1 to 899 without 666, groups from 1 to 99 and serials from 1 to 9999."""

    def written(new: Column) -> Column:
        new_area = new[0] + 1 + (new[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", new_area, new[1] + 1, new[2] + 1)

    area, group, serial = (split(value, "-")[place].cast("int") for place in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    symbols = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return when(is_valid, let(permute(symbols, lit([898, 99, 9999])), written))


def _pseudonymise_nanp_phone(value: Column, permute: FeistelCipher) -> Column:
    """Area codes and exchanges start with 2 to 9. One outside that range stays outside."""

    def replace(digits: Column) -> Column:
        number = F.slice(digits, -10, 10)

        def by_place(regular: int, irregular: int, elsewhere: int) -> Column:
            return transform(
                number,
                lambda digit, place: when(~place.isin(0, 3), elsewhere)
                .when(digit >= 2, regular)
                .otherwise(irregular),
            )

        new = _permute_in_ranges(number, by_place(2, 0, 0), by_place(8, 2, 10), permute)
        return _replace_digits(
            value, concat(F.slice(digits, 1, size(digits) - 10), new)
        )

    return let(_extract_digits(value), replace)


def _pseudonymise_international_phone(value: Column, permute: FeistelCipher) -> Column:
    """Of 9 to 15 digits the first three stay, as they hold the country code, and so does "(0)"."""
    dialled = F.replace(value, lit("(0)"), lit("()"))

    def replace(digits: Column) -> Column:
        new = concat(
            F.slice(digits, 1, 3), _permute_digits(_drop_first(digits, 3), permute)
        )
        written = F.replace(_replace_digits(dialled, new), lit("()"), lit("(0)"))
        return when(size(digits).between(9, 15), written)

    return let(_extract_digits(dialled), replace)


def _pseudonymise_ipv4(value: Column, permute: FeistelCipher) -> Column:
    """Each octet keeps its number of digits."""

    def replace(octets: Column) -> Column:
        def by_width(choices: list[int]) -> Column:
            return transform(
                octets, lambda octet: element_at(lit(choices), F.length(octet))
            )

        lows = by_width([0, 10, 100])
        radices = by_width([10, 90, 156])
        new = _permute_in_ranges(octets.cast("array<bigint>"), lows, radices, permute)
        return array_join(new.cast("array<string>"), ".")

    return let(split(value, r"\."), replace)


def _pseudonymise_ipv6(value: Column, permute: FeistelCipher) -> Column:
    """The first group and the groups of zeros stay, and the others keep their number of digits."""
    significant = r"[1-9a-fA-F]\p{XDigit}*"

    def replace(groups: Column) -> Column:
        numbers = transform(
            _drop_first(groups, 1), lambda group: conv(group, 16, 10).cast("bigint")
        )
        lows = transform(
            _drop_first(groups, 1), lambda g: F.pow(16, F.length(g) - 1).cast("bigint")
        )
        new = _permute_in_ranges(
            numbers, lows, transform(lows, lambda low: 15 * low), permute
        )
        new_groups = concat(
            F.slice(groups, 1, 1), transform(new, lambda number: F.hex(number))
        )
        written = _replace_digits(value, new_groups, significant)
        return when(value == lower(value), lower(written)).otherwise(written)

    return let(regexp_extract_all(value, lit(significant), 0), replace)


def _build_date_pii_type(notations: Mapping[str, str]) -> PiiType:
    """A calendar day becomes another, the same one in whichever notation it is written.

    Only a day above 12 shows that it stands before its month. So the permutation is repeated
    until it comes to a day on the same side of 12 (cycle walking).
    """

    def pseudonym(value: Column, permute: FeistelCipher) -> Column:
        width = _DAY_RADICES[1]

        def is_high(day: Column) -> Column:
            return dayofmonth(lit(_FIRST_DAY) + day) > 12

        def walk(start: Column, day: Column, step: Column) -> Column:
            new = permute(
                array(floor(day / width), day % width), lit(list(_DAY_RADICES))
            )
            new_day = let(new, lambda n: n[0] * width + n[1]).cast("int")
            return when((step > 1) & (is_high(day) == is_high(start)), day).otherwise(
                new_day
            )

        def in_its_notation(
            convert: Callable[[Column, str], Column], what: Column
        ) -> Column:
            cases = when(lit(False), None)
            for notation, pattern in notations.items():
                cases = cases.when(
                    value.rlike(rf"\A{pattern}\z"), convert(what, notation)
                )
            return cases

        def replace(day: Column) -> Column:
            steps = sequence(lit(1), lit(_MAX_CYCLE_WALK_STEPS))
            new_date = lit(_FIRST_DAY) + aggregate(
                steps, day, lambda at, n: walk(day, at, n)
            )
            return when(
                day.isNotNull(), let(new_date, partial(in_its_notation, date_format))
            )

        return let(
            datediff(in_its_notation(try_to_date, value), lit(_FIRST_DAY)), replace
        )

    return PiiType("date", "|".join(notations.values()), pseudonym)


PII_TYPES = (
    PiiType("email", f"{_EMAIL_LOCAL_PART}@{_DOMAIN}", _pseudonymise_email),
    PiiType("iban", _build_iban_pattern(), _pseudonymise_iban),
    PiiType(
        "card",
        r"\d{16}|[2-6]\d{12,18}|3\d{3}[ -]\d{6}[ -]\d{4,5}|" + _GROUPED_CARD_NUMBER,
        _pseudonymise_card,
    ),
    PiiType("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiType(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
        _pseudonymise_nanp_phone,
    ),
    PiiType(
        "phone",
        r"\+[2-9](?:(?:[ .-]| ?\(|\) ?)?\d){8,14}",
        _pseudonymise_international_phone,
    ),
    PiiType("ip", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", _pseudonymise_ipv4),
    PiiType("ip", _IPV6, _pseudonymise_ipv6),
    _build_date_pii_type(DATE_FORMATS),
)


def pseudonymise(
    docs: DataFrame,
    key: str,
    kinds: Sequence[PiiType] = PII_TYPES,
    *,
    backwards: bool = False,
) -> DataFrame:
    """Replace the valid personal data in each whole `text` by pseudonyms of the same format.

    Look-alikes that fail their validation, such as a card number with a wrong check digit or the
    30th of February, stay as they are and hide no valid value that begins inside them. Of valid
    values that overlap, the first is replaced. Each row is treated on its own, repeated ones too,
    and an empty table stays empty. A null text stays null with nothing found. The added columns
    replace input columns of the same name.

    Args:
        key: The secret that selects the permutations. Whoever has it, or can read the job's
            query plans, can undo them.
        backwards: Turn pseudonyms back into the values. A date comes back as the same day, but
            perhaps with other leading zeros or its month's name in full. A value inside a
            look-alike is lost if its pseudonym happens to have made that look-alike valid.

    Returns:
        The rows with the new `text`, and with `n_pii` and `pii`, the `kind` and `pseudonym` of
        each replaced value in the order of the text. Only dates can change in length.
    """
    if not key:
        raise ValueError("Pseudonyms need a key")
    # This matches only the place at which a candidate begins, so candidates may overlap.
    start = f"{_START}(?=(?:{'|'.join(kind.pattern for kind in kinds)}){_END})"

    def finding(kind: PiiType, value: Column) -> Column:
        def noted(pseudonym: Column) -> Column:
            found = make_struct(kind=lit(kind.name), pseudonym=pseudonym)
            return when(
                pseudonym.isNotNull(), make_struct(pii=found, length=F.length(value))
            )

        permute = FeistelCipher(key, kind.name, backwards)
        return when(value != "", let(kind.pseudonym(value, permute), noted))

    def first_valid(ahead: Column) -> Column:
        values = [
            regexp_extract(ahead, rf"\A(?:{kind.pattern}){_END}", 0) for kind in kinds
        ]
        return coalesce(
            *(let(value, partial(finding, k)) for k, value in zip(kinds, values))
        )

    def rewritten(line: Column) -> Column:
        def with_candidates(aheads: Column) -> Column:
            # A split makes no empty first piece, so the line is led by a character to drop.
            pieces = split(concat(lit(" "), line), start)
            return when(
                size(aheads) > 0,
                let(pieces, partial(_replace_candidates, first_valid, aheads)),
            )

        aheads = regexp_extract_all(
            line, lit(f"{start}(?=((?s:.){{1,{MAX_MATCH_LENGTH}}}))"), 1
        )
        replaced = when(line.rlike(r"[\d@]"), let(aheads, with_candidates))
        return coalesce(replaced, make_struct(line=line, pii=array()))

    def joined(lines: Column) -> Column:
        pii = coalesce(flatten(lines.pii), array())
        text = array_join(lines.line, "\n")
        return make_struct(text=text, n_pii=size(pii).cast("bigint"), pii=pii)

    return expand_struct(docs, let(transform(split("text", "\n"), rewritten), joined))


def _replace_candidates(
    find: Callable[[Column], Column], aheads: Column, pieces: Column
) -> Column:
    """A `line` and its `pii`, from going through its candidates and passing over the covered ones.

    Args:
        find: Gives the `pii` and `length` of the valid value with which a text begins, or null.
        aheads: The text from each candidate on, as far as a value can reach.
        pieces: The line after one extra character, cut where candidates begin.
    """

    def visit(state: Column, candidate: Column) -> Column:
        def after(found: Column) -> Column:
            covered = coalesce(found.length, state.covered)
            rest = substring(candidate.piece, covered + 1, F.length(candidate.piece))
            done = array_append(state.done, make_struct(pii=found.pii, rest=rest))
            return make_struct(
                covered=greatest(covered - F.length(candidate.piece), zero), done=done
            )

        return let(when(state.covered == 0, find(candidate.ahead)), after)

    def written(done: Column) -> Column:
        parts = transform(
            done, lambda part: concat_ws("", part.pii.pseudonym, part.rest)
        )
        line = concat(
            substring(pieces[0], 2, F.length(pieces[0])), array_join(parts, "")
        )
        return make_struct(
            line=line, pii=F.filter(done.pii, lambda pii: pii.isNotNull())
        )

    zero = lit(0)
    part = "struct<pii: struct<kind: string, pseudonym: string>, rest: string>"
    candidates = zip_with(
        _drop_first(pieces, 1), aheads, lambda a, b: make_struct(piece=a, ahead=b)
    )
    begun = make_struct(covered=zero, done=array().cast(f"array<{part}>"))
    return let(aggregate(candidates, begun, visit).done, written)


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<bigint>")


def _replace_digits(value: Column, digits: Column, own: str = r"\d") -> Column:
    """The value with other digits in the places of its own."""
    pieces = zip_with(split(value, own), digits, lambda gap, n: concat_ws("", gap, n))
    return array_join(pieces, "")


def _drop_first(values: Column, count: int) -> Column:
    return F.slice(values, count + 1, size(values))


def _permute_digits(digits: Column, permute: FeistelCipher) -> Column:
    return permute(digits, array_repeat(lit(10), size(digits)))


def _permute_in_ranges(
    numbers: Column, lows: Column, radices: Column, permute: FeistelCipher
) -> Column:
    """Permute numbers that each lie in a range of `radices` values from `lows` on."""
    new = permute(zip_with(numbers, lows, lambda number, low: number - low), radices)
    return zip_with(new, lows, lambda number, low: number + low)


def _get_alphabet(character: Column) -> Column:
    """The characters that may stand in the place of this one."""
    return coalesce(
        *(when(lit(a).contains(character), a) for a in ALPHABETS), character
    )


def _luhn_check_digit(body: Column) -> Column:
    def term(digit: Column, place: Column) -> Column:
        return when(place % 2 == 1, digit).otherwise(
            2 * digit - 9 * (digit > 4).cast("int")
        )

    return pmod(-total(transform(reverse(body), term)), lit(10))


def _mod_97(iban: Column) -> Column:
    def step(remainder: Column, character: Column) -> Column:
        shift = when(character <= "9", 10).otherwise(100)
        return (remainder * shift + conv(character, 36, 10).cast("int")) % 97

    rotated = regexp_replace(F.replace(iban, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), step)
