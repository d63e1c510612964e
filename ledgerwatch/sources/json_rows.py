"""Convert source JSON text to typed rows.

Each file is validated once as a whole, then its objects are cast independently. Values are cast
from their raw text, so 7 and "7" stay distinguishable and money never passes through a float.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from ledgerwatch.functions.json_values import to_castable_string
from ledgerwatch.schema import STAGED_SPECS, Field, FieldType, TableSpec
from ledgerwatch.session import get_shuffle_partitions
from ledgerwatch.sources.json_objects import StrictJsonReader, flat_map_column

_SEQ_FIELD = Field("seq", "seq", FieldType.ID)


def with_record_count(files_df: DataFrame) -> DataFrame:
    """Add `record_count`, which is null unless `content` is a single array of objects."""

    def count_records(
        reader: StrictJsonReader, content: str
    ) -> list[tuple[int | None]]:
        objects = reader.array(content)
        return [(None if objects is None else len(objects),)]

    text_df = _repartition_files(files_df).withColumn("_text", col("content"))
    return flat_map_column(text_df, "_text", count_records, "record_count int")


def get_file_statuses(inbox_df: DataFrame) -> DataFrame:
    """Return the status (READ, UNREADABLE or MISSING) and record count per folder and table.

    Each folder reports the five expected tables, plus one for each additional JSON file.
    """
    table_names = explode(lit([spec.name for spec in STAGED_SPECS])).alias("table_name")
    expected_df = (
        inbox_df.select("folder_id").distinct().select("folder_id", table_names)
    )
    json_files_df = inbox_df.filter("endswith(file_name, '.json')")
    actual_df = with_record_count(
        json_files_df.select("folder_id", "file_name", "content")
    ).selectExpr(
        "folder_id",
        "left(file_name, length(file_name) - length('.json')) AS table_name",
        "if(record_count IS NULL, 'UNREADABLE', 'READ') AS status",
        "bigint(record_count) AS record_count",
    )
    statuses_df = actual_df.join(expected_df, ["folder_id", "table_name"], "full")
    return statuses_df.fillna({"status": "MISSING", "record_count": 0})


def parse_files(
    files_df: DataFrame,
    spec: TableSpec,
    passthrough_columns: Sequence[str] = (),
    *,
    text_as_written: bool = False,
    as_staged: bool = False,
) -> DataFrame:
    """Parse the table's readable files into one typed row per object, with a 0-based `position`.

    A value that cannot be cast becomes null, and its column is listed in `unfit_fields`.

    Args:
        files_df: The `file_name` and `content` of each file. Other tables' files are ignored.
        passthrough_columns: File-level columns to copy to each output row.
        text_as_written: Accept any JSON value verbatim in text columns.
        as_staged: Keep extra data for validation: out-of-range money values, and the object's raw
            text as `record_json`.
    """
    table_files_df = files_df.filter(col("file_name") == spec.file_name).select(
        *passthrough_columns, "content"
    )
    typed_df = cast_fields(
        _explode_objects(table_files_df, spec.fields), spec, text_as_written, as_staged
    )
    return typed_df if as_staged else typed_df.drop("record_json")


def parse_records(
    records_df: DataFrame, spec: TableSpec, keep_text: bool = True
) -> DataFrame:
    """Parse `record_json`, which holds one object per row, into the table's staged columns.

    If there is no `seq` column, each object must have a `seq` field. Invalid records fail the job,
    because a truncated object would otherwise look like one with null values.

    Args:
        keep_text: Keep `record_json`, which is larger than all other columns combined.
    """
    needs_seq = "seq" not in records_df.columns
    fields = [*spec.fields, _SEQ_FIELD] if needs_seq else spec.fields
    source_names = [field.delivered for field in fields]
    table_name = spec.name

    def parse_record(reader: StrictJsonReader, text: str) -> list[tuple]:
        values = reader.object(text)
        raw_fields = (
            None if values is None else reader.fields(text, values, source_names)
        )
        if raw_fields is None or (needs_seq and raw_fields[-2] != "integer"):
            raise ValueError(
                f"A record of {table_name} is not a JSON object with a seq"
            )
        return [(text if keep_text else None, *raw_fields)]

    objects_df = flat_map_column(
        records_df, "record_json", parse_record, object_schema(fields)
    )
    if needs_seq:
        objects_df = objects_df.selectExpr(
            "* EXCEPT (_seq_type, _seq_text)", "bigint(_seq_text) AS seq"
        )
    typed_df = cast_fields(objects_df, spec, text_as_written=False, as_staged=True)
    return typed_df if keep_text else typed_df.drop("record_json")


def _repartition_files(files_df: DataFrame) -> DataFrame:
    """Rebalance files, since parsing costs far more than a shuffle and compression hides skew."""
    return files_df.repartition(get_shuffle_partitions(files_df.sparkSession))


def _explode_objects(files_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Explode `content` into one row per object, with its `position`, raw text and fields."""
    source_names = [field.delivered for field in fields]

    def parse_array(reader: StrictJsonReader, content: str) -> Iterator[tuple]:
        for position, (text, values) in enumerate(reader.array(content) or []):
            yield position, text, *reader.fields(text, values, source_names)

    schema = f"position bigint, {object_schema(fields)}"
    return flat_map_column(_repartition_files(files_df), "content", parse_array, schema)


def _raw_field_columns(fields: Sequence[Field]) -> list[str]:
    """Return the names of the columns that hold each field's JSON type and text."""
    return [
        f"_{field.name}_{suffix}" for field in fields for suffix in ("type", "text")
    ]


def object_schema(fields: Sequence[Field]) -> str:
    """Return the schema before `cast_fields`: raw text plus `StrictJsonReader.fields` output."""
    return ", ".join(
        f"{name} string" for name in ["record_json", *_raw_field_columns(fields)]
    )


def cast_fields(
    objects_df: DataFrame, spec: TableSpec, text_as_written: bool, as_staged: bool
) -> DataFrame:
    """Replace the raw type and text columns with the table's typed columns and `unfit_fields`."""
    passthrough_columns = [
        name
        for name in objects_df.columns
        if name not in _raw_field_columns(spec.fields)
    ]
    typed_columns = {}
    for field in spec.fields:
        type_column, text_column = _raw_field_columns([field])
        is_validated_key = as_staged and field.unique
        use_raw_text = (
            text_as_written and field.kind is FieldType.TEXT and not is_validated_key
        )
        value = (
            col(text_column)
            if use_raw_text
            else to_castable_string(field, type_column, text_column)
        )
        target_type = field.kind.staged_type if as_staged else field.kind.value
        typed_columns[field.name] = value.try_cast(target_type)
    cast_checks = [
        f"if({name} IS NULL AND _{name}_type IS NOT NULL, '{name}', NULL)"
        for name in typed_columns
    ]
    failed_casts_expr = f"array_except(array({', '.join(cast_checks)}), array(string(NULL))) AS unfit_fields"
    return objects_df.withColumns(typed_columns).selectExpr(
        *passthrough_columns, *typed_columns, failed_casts_expr
    )
