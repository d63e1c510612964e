"""String expressions that handle all Unicode whitespace consistently."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, rlike

WHITESPACE = r"\p{IsWhite_Space}"
# The lookbehind keeps matching linear-time on text with long runs of interior whitespace.
_TRIM_PATTERN = rf"\A{WHITESPACE}++|(?<!{WHITESPACE}){WHITESPACE}++\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including the tabs and newlines `trim` leaves."""
    return regexp_replace(text, _TRIM_PATTERN, "")


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches a regular expression."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return matches_fully(text, f"{WHITESPACE}*+")


def to_single_line(text: Column | str) -> Column:
    """Replace newlines with commas in multiline text, such as a postal address."""
    return replace(text, lit("\n"), lit(", "))
