"""Monetary expressions. Amounts stay decimal end to end, so sums and comparisons are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, format_number, length, lit

from ledgerwatch.schema import MONEY_PRECISION

TOTAL_TYPE = "decimal(38,2)"


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def cast_to_total(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used for reported totals, replacing null with 0."""
    return coalesce_zero(amount).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 if it has no non-null amounts."""
    return cast_to_total(F.sum(amount))


def exceeds_max_amount(amount: Column | str) -> Column:
    """Check whether an amount's absolute value is too large for the warehouse."""
    return F.abs(amount) >= 10**MONEY_PRECISION


def count_integer_digits(amount: Column | str) -> Column:
    """Count the digits before the decimal point."""
    return length(floor(F.abs(amount)).cast("string"))


def format_money(amount: Column | str) -> Column:
    """Format an amount as an integer with thousands separators, rounding half to even."""
    return format_number(amount, 0)
