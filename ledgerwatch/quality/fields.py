"""Row-level checks for required keys, formats and column size limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from ledgerwatch.functions.money import exceeds_max_amount, count_integer_digits
from ledgerwatch.functions.text import is_blank, matches_fully, strip
from ledgerwatch.schema import MONEY_PRECISION, Field, FieldType, TableSpec


def normalize_key(field: Field) -> Column:
    """Normalize a key for comparison and storage by trimming whitespace from text values."""
    return strip(field.name) if field.kind is FieldType.TEXT else col(field.name)


def trim_keys(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Trim the text key columns, leaving all other columns unchanged."""
    return df.withColumns(
        {f.name: normalize_key(f) for f in spec.keys if f.kind is FieldType.TEXT}
    )


def missing_reason(field: Field) -> Column:
    """Return the reason a key is missing ("NULL", "ZERO" or "BLANK"), or null if it is present."""
    if field.kind is FieldType.TEXT:
        return when(isnull(field.name), "NULL").when(is_blank(field.name), "BLANK")
    return when(isnull(field.name), "NULL").when(expr(f"{field.name} = 0"), "ZERO")


def is_malformed(field: Field) -> Column:
    """Return whether the trimmed key fails to match the field's pattern."""
    return ~matches_fully(normalize_key(field), field.pattern)


def get_size_limited_fields(spec: TableSpec) -> list[Field]:
    """Return the fields that have a length or precision limit in the warehouse."""
    return [
        field
        for field in spec.fields
        if field.max_length or field.kind is FieldType.MONEY
    ]


def exceeds_limit(field: Field, trimmed: bool = False) -> Column:
    """Return whether the value exceeds the field's size limit, or null if the value is null."""
    if field.kind is FieldType.MONEY:
        return exceeds_max_amount(field.name)
    return length(strip(field.name) if trimmed else field.name) > field.max_length


def find_missing_keys(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Return rows with missing keys, with the first missing field, its reason and the count."""
    violations = []
    for field in spec.keys:
        reason = missing_reason(field)
        violation = struct(lit(field.name).alias("field"), reason.alias("reason"))
        violations.append(when(isnotnull(reason), violation))
    missing_count = sum(isnotnull(violation).cast("int") for violation in violations)
    return (
        df.select(
            "seq",
            coalesce(*violations).alias("first"),
            missing_count.alias("missing_count"),
        )
        .filter("missing_count > 0")
        .select("seq", "first.*", "missing_count")
    )


def check_key_format(field: Field, df: DataFrame) -> DataFrame:
    """Return each row's trimmed text key and its status: MISSING, FORMAT (malformed) or VALID."""
    status = (
        when(isnotnull(missing_reason(field)), "MISSING")
        .when(is_malformed(field), "FORMAT")
        .otherwise("VALID")
    )
    return df.select(
        "seq",
        normalize_key(field).alias(field.name),
        status.alias("status"),
        (~normalize_key(field).eqNullSafe(col(field.name))).alias("was_trimmed"),
    )


def find_limit_violations(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Return one row per value that exceeds its column limit, with the allowed and actual size.

    Text is measured in code points, and money in digits before the decimal point.
    """

    def build_size_struct(field: Field) -> Column:
        size = (
            count_integer_digits(field.name)
            if field.kind is FieldType.MONEY
            else length(field.name)
        )
        return struct(
            lit(field.name).alias("field"),
            lit(field.max_length or MONEY_PRECISION).alias("allowed_size"),
            size.alias("actual_size"),
        )

    fields = get_size_limited_fields(spec)
    return (
        trim_keys(spec, df)
        .filter(array_contains(array(*map(exceeds_limit, fields)), True))
        .select("seq", inline(array(*map(build_size_struct, fields))))
        .filter("actual_size > allowed_size")
    )
