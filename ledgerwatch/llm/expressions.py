"""Helpers for building column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, lit, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once no matter how often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct column with one field per keyword argument."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def total(numbers: Column) -> Column:
    """Return the sum of an integer array as a bigint."""
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)
