"""Conversion between source JSON values and typed columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json

from ledgerwatch.functions.text import WHITESPACE
from ledgerwatch.functions.times import format_iso_timestamp
from ledgerwatch.schema import Field, FieldType, TableSpec

# Accepted string formats for ids, monetary amounts and timestamps.
_DIGITS_PATTERN = rf"\A{WHITESPACE}*+(\d++){WHITESPACE}*+\z"
_PLAIN_DECIMAL_PATTERN = (
    rf"\A{WHITESPACE}*+([+-]?(?:\d++\.?\d*+|\.\d++)){WHITESPACE}*+\z"
)
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)\z"
)

# Matches zero with any exponent, or a number so small that expanding it would exhaust memory.
_UNDERFLOW_PATTERN = r"\A-?[0.]++[eE]|[eE]-0*[1-9]\d{5,}\z"

# Per field type: the JSON types accepted as is, and the regex that string values must match.
_ACCEPTED_FORMATS = {
    FieldType.ID: (["integer"], _DIGITS_PATTERN),
    FieldType.MONEY: (["integer", "number"], _PLAIN_DECIMAL_PATTERN),
    FieldType.TIME: ([], _ISO_TIMESTAMP_PATTERN),
    FieldType.FLAG: (["boolean"], None),
    FieldType.TEXT: (["string"], None),
}


def to_castable_string(field: Field, json_type_col: str, value_col: str) -> Column:
    """Convert a JSON value to a string that casts to the field's type only if its format is valid.

    Ids and monetary amounts may be numbers or strings, and a unique text field may be an integer.

    Args:
        json_type_col: Column holding the JSON type: integer, number, string, boolean or other.
        value_col: Column holding a string's content, or the raw JSON text of any other value.
    """
    accepted_types, pattern = _ACCEPTED_FORMATS[field.kind]
    if field.kind is FieldType.TEXT and field.unique:
        accepted_types = [*accepted_types, "integer"]
    exprs_by_type = {json_type: value_col for json_type in accepted_types}
    if "number" in accepted_types:
        exprs_by_type["number"] = (
            f"if({value_col} RLIKE r'{_UNDERFLOW_PATTERN}', '0', {value_col})"
        )
    if pattern:
        exprs_by_type["string"] = f"regexp_extract({value_col}, r'{pattern}')"
    when_clauses = " ".join(
        f"WHEN '{json_type}' THEN {expr}" for json_type, expr in exprs_by_type.items()
    )
    return F.expr(f"CASE {json_type_col} {when_clauses} END")


def to_source_columns(fields: Iterable[Field]) -> list[Column]:
    """Alias columns to their source field names, formatting timestamps as ISO 8601 strings."""
    return [
        (
            format_iso_timestamp(col(f.name))
            if f.kind is FieldType.TIME
            else col(f.name)
        ).alias(f.delivered)
        for f in fields
    ]


def record_json(spec: TableSpec) -> Column:
    """Serialize a row as a JSON object in the source format."""
    return to_json(
        struct(*to_source_columns(spec.fields)), {"ignoreNullFields": "false"}
    )
