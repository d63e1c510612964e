"""Read and write batches as folders of JSON files.

A table of any size arrives either as `<table>.json`, a single array of objects, or as JSON Lines
with the arrival order in a `seq` field. JSON Lines are read from `<table>.jsonl` (a file or a
folder) or from the versioned `<table>` folder created by `write_json_batch`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.functions.json_values import to_source_columns
from ledgerwatch.schema import SPECS_BY_NAME, STORED_SPECS, FieldType, Tables, TableSpec
from ledgerwatch.session import run_concurrently
from ledgerwatch.sources import files
from ledgerwatch.sources.datasets import get_session
from ledgerwatch.sources.json_arrays import read_json_arrays
from ledgerwatch.sources.json_rows import parse_records
from ledgerwatch.sources.scratch import snapshot
from ledgerwatch.sources.tables import Table

log = logging.getLogger(__name__)


def json_lines_table(spark: SparkSession, path: str, spec: TableSpec) -> Table:
    """Return a JSON Lines table that uses source field names and ISO timestamps."""
    field_types = [
        (f, "string" if f.kind is FieldType.TIME else f.kind.staged_type)
        for f in spec.fields
    ]
    schema = ", ".join(
        f"{field.delivered} {json_type}" for field, json_type in field_types
    )
    return Table(spark, path, f"seq bigint, {schema}", format="json")


def write_json_batch(batch: Tables, folder: str, skip_empty: bool = False) -> None:
    """Write each table as JSON Lines under its name, overwriting any previous output."""

    def write_table(name: str) -> None:
        df, spec = batch[name], SPECS_BY_NAME[name]
        table = json_lines_table(df.sparkSession, f"{folder}/{spec.file_stem}", spec)
        if not (skip_empty and df.isEmpty() and not table.exists()):
            seq_columns = ["seq"] if "seq" in df.columns else []
            present_fields = [
                field for field in spec.fields if field.name in df.columns
            ]
            row_count = table.write(
                df.select(*seq_columns, *to_source_columns(present_fields))
            )
            log.info("Wrote %d %s to %s", row_count, name, folder)

    run_concurrently(get_session(batch), write_table, batch)


def read_json_batch(
    spark: SparkSession, folder: str, keep_text: bool = True
) -> dict[str, DataFrame]:
    """Parse and materialize the tables in a batch folder, with `seq` and `record_json` columns.

    An unreadable file is logged and produces an empty table. A JSON file with an unrecognized name
    produces a table with only those two columns. The source files are left in place.

    Args:
        keep_text: Whether to keep `record_json` for JSON Lines. It is only needed for quarantine.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"No such folder: {folder}")
    file_names = set(files.find(spark, folder, "*.{json,jsonl}"))

    def read_array(file_name: str, spec: TableSpec | None = None) -> DataFrame:
        df = read_json_arrays(spark, folder, [file_name], spec).rows
        return df.drop("file").withColumnRenamed("position", "seq")

    def read_known_table(spec: TableSpec) -> DataFrame | None:
        if spec.file_name in file_names:
            return read_array(spec.file_name, spec)
        versioned_table = Table(
            spark, f"{folder}/{spec.file_stem}", "value string", format="text"
        )
        if f"{spec.file_stem}.jsonl" in file_names:
            lines_df = spark.read.text(files.escape(f"{folder}/{spec.file_stem}.jsonl"))
        elif versioned_table.exists():
            lines_df = versioned_table.read()
        else:
            return None
        records_df = lines_df.filter("value != ''").toDF("record_json")
        return snapshot(parse_records(records_df, spec, keep_text))

    known_tables = zip(
        SPECS_BY_NAME, run_concurrently(spark, read_known_table, STORED_SPECS)
    )
    batch = {name: df for name, df in known_tables if df is not None}
    for file_name in file_names - {spec.file_name for spec in STORED_SPECS}:
        name = file_name.removesuffix(".json")
        if file_name.endswith(".json") and name not in SPECS_BY_NAME:
            batch[name] = read_array(file_name)
    return batch
