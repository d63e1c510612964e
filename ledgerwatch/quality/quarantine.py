"""Quarantine records that present rejected rows for manual review and correction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, replace, when

from ledgerwatch.functions.json_values import record_json
from ledgerwatch.operators.joins import union_with_table_name
from ledgerwatch.quality.fields import normalize_key
from ledgerwatch.quality.validation import ValidationResult
from ledgerwatch.schema import STAGED_SPECS, SPECS_BY_NAME, Field, Tables, TableSpec
from ledgerwatch.sources.json_rows import parse_records

QUARANTINE_SCHEMA = (
    "seq bigint, verdict string, field string, message string, record_json string,"
    " run_date date, table_name string"
)

# Error message template for each issue type. `%s` is a placeholder for the invalid value.
MESSAGE_TEMPLATES = {
    "LIMIT": "{field} does not fit database table {title}",
    "UNFIT": "{field} does not fit database table {title}",
    "MISSING": "NULL/missing {field} in {table}",
    "FORMAT": "Invalid {field} format: %s",
    "DUPLICATE": "Duplicate {field}: %s",
    "ORPHAN": "Invalid foreign key {field}: %s not found in {parent_title}",
    "NO_PARENT": "Foreign key reference field {parent_key} not yet loaded when processing {field}",
    "EXISTS": "{field} exists in database table {title}: %s",
    "UNRESOLVED": "Foreign key {parent_key} not found in DB: {parent_title}",
}


def message_template(verdict: str, spec: TableSpec, field: Field) -> str:
    """Format the message for a verdict and field, leaving the `%s` value placeholder unfilled."""
    parent_spec = SPECS_BY_NAME[field.parent] if field.parent else spec
    return MESSAGE_TEMPLATES[verdict].format(
        field=field.delivered,
        table=spec.name,
        title=spec.title,
        parent_key=parent_spec.fields[0].delivered,
        parent_title=parent_spec.title,
    )


def issue_message(spec: TableSpec) -> Column:
    """Build the error message column from a validated row's `verdict` and `field`."""
    verdict_field_pairs = [
        (verdict, field)
        for verdict in MESSAGE_TEMPLATES
        for field in (spec.fields if verdict in ("LIMIT", "UNFIT") else spec.keys)
    ]
    map_entries = ", ".join(
        f"'{v} {f.name}', '{message_template(v, spec, f)}'"
        for v, f in verdict_field_pairs
    )
    key_values = [
        when(expr(f"field = '{f.name}'"), normalize_key(f).cast("string"))
        for f in spec.keys
    ]
    template = expr(f"map({map_entries})[verdict || ' ' || field]")
    return replace(template, lit("%s"), coalesce(*key_values, lit("")))


def build_table_quarantine(
    spec: TableSpec, validated_df: DataFrame, *row_key: str
) -> DataFrame:
    """Return the rows that are not CLEAN, each with its error message and original values.

    Rows parsed from JSON keep their existing `record_json`, which also preserves the values that
    did not fit their column.
    """
    record = (
        col("record_json")
        if "record_json" in validated_df.columns
        else record_json(spec)
    )
    return validated_df.filter("verdict != 'CLEAN'").select(
        *row_key,
        "verdict",
        "field",
        issue_message(spec).alias("message"),
        record.alias("record_json"),
        expr(
            "run_date"
            if "run_date" in validated_df.columns
            else "date(NULL) AS run_date"
        ),
    )


def build_batch_quarantine(validation: ValidationResult) -> DataFrame:
    """Union the quarantine records of all tables in a batch."""
    row_key = validation.options.row_key
    return union_with_table_name(
        {
            s.name: build_table_quarantine(s, df, *row_key)
            for s, df in validation.judged.items()
        }
    )


def quarantine_to_batch(quarantine_df: DataFrame) -> Tables:
    """Parse one batch's quarantine back into a batch, to replay after fixing rows or parents."""
    batch = {}
    for spec in STAGED_SPECS:
        records_df = quarantine_df.filter(f"table_name = '{spec.name}'")
        batch[spec.name] = parse_records(
            records_df.select("seq", "run_date", "record_json"), spec
        )
    return batch
