"""Jobs that process all delivered folders in an inbox together, treating each folder as a batch."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    count,
    explode,
    expr,
    isnull,
    lit,
    size,
    when,
)

from ledgerwatch.operators.joins import lookup_join, union_with_table_name, union_all
from ledgerwatch.plans.stages import append_in_dependency_order, load_order
from ledgerwatch.quality.fields import exceeds_limit, get_size_limited_fields
from ledgerwatch.quality.quarantine import QUARANTINE_SCHEMA, build_batch_quarantine
from ledgerwatch.quality.references import find_dangling_references, distinct_ids
from ledgerwatch.quality.relevance import RelevantHistory
from ledgerwatch.quality.validation import Options, ValidationResult, validate
from ledgerwatch.schema import STAGED_SPECS, Tables, TableSpec
from ledgerwatch.session import run_concurrently
from ledgerwatch.sources.json_rows import get_file_statuses, parse_files
from ledgerwatch.sources.scratch import snapshot
from ledgerwatch.sources.tables import Table
from ledgerwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def validate_folders(
    inbox: DataFrame, history: Tables, output_dir: str
) -> ValidationResult:
    """Validate each folder against the history, independently of the other folders.

    Writes `clean/<table>` sorted by `folder_id`, for the tables that have clean rows; the
    `quarantine`, with each rejected record as it was delivered; and the list of `unreadable`
    files. The folder is a regular column, as partitioning by it would create millions of small
    files. A clean row lists any values that did not fit the schema in `unfit_fields` and, if
    there are any, retains its raw JSON.
    """
    spark = inbox.sparkSession
    batch = _parse(inbox, as_staged=True)
    history = RelevantHistory(batch).for_validation(history)
    validation = validate(batch, history, Options(scope=("folder_id",)))

    def write_clean_table(table: tuple[str, DataFrame]) -> None:
        name, df = table
        df = df.withColumn(
            "record_json", when(size("unfit_fields") > 0, df.record_json)
        )
        clean_table = Table(spark, f"{output_dir}/clean/{name}", df.schema.toDDL())
        if clean_table.exists() or not df.isEmpty():
            rebalanced_df = df.hint("rebalance", "folder_id")
            clean_table.write(rebalanced_df.sortWithinPartitions("folder_id", "seq"))

    run_concurrently(
        spark,
        write_clean_table,
        validation.clean("unfit_fields", "record_json").items(),
    )
    schema = f"folder_id bigint, {QUARANTINE_SCHEMA}"
    Table(spark, f"{output_dir}/quarantine", schema, ["table_name"]).write(
        build_batch_quarantine(validation)
    )
    unreadable_df = get_file_statuses(inbox).filter("status = 'UNREADABLE'")
    if unreadable_count := Table(
        spark, f"{output_dir}/unreadable", unreadable_df.schema.toDDL()
    ).write(unreadable_df):
        log.warning(
            "%d unreadable files count as empty; see %s/unreadable",
            unreadable_count,
            output_dir,
        )
    return validation


def load_folders(inbox: DataFrame, warehouse: Warehouse, run_id: str) -> DataFrame:
    """Load folders without cleaning them. Each table of a folder is loaded in full or not at all.

    A table is FAILED if any of its records violates a warehouse constraint. The folder's
    later tables are then SKIPPED, and its earlier ones stay LOADED.

    Returns:
        The `status` and `loaded_rows` of each folder's five tables.
    """
    batch = _parse(inbox, text_as_written=True)
    history = RelevantHistory(batch).for_load(warehouse.read(without_run=run_id))
    table_names = [spec.name for spec in STAGED_SPECS]
    folder_tables_df = inbox.select(
        "folder_id", explode(lit(table_names)).alias("table_name")
    )
    records_df = union_with_table_name(
        {name: batch[name].select("folder_id", "seq") for name in table_names}
    )
    failures_df = union_with_table_name(
        {s.name: _find_failing_folders(s, batch, history) for s in STAGED_SPECS}
    )

    preceding_tables_window = (
        Window.partitionBy("folder_id")
        .orderBy(load_order())
        .rowsBetween(-len(table_names), -1)
    )
    load_status_df = snapshot(
        union_all(
            [folder_tables_df, records_df, failures_df.withColumn("fails", lit(True))]
        )
        .groupBy("folder_id", "table_name")
        .agg(count("seq").alias("objects"), F.max("fails").alias("fails"))
        .withColumn("stopped", F.max("fails").over(preceding_tables_window))
        .selectExpr(
            "folder_id",
            "table_name",
            "CASE WHEN stopped THEN 'SKIPPED' WHEN fails THEN 'FAILED' ELSE 'LOADED' END AS status",
            "if(stopped OR fails, 0, objects) AS loaded_rows",
        )
    )

    def get_loadable_rows(name: str) -> DataFrame:
        folders_df = load_status_df.filter(
            f"table_name = '{name}' AND status = 'LOADED'"
        )
        return lookup_join(batch[name], folders_df, ["folder_id"], "left_semi")

    append_in_dependency_order(
        {name: get_loadable_rows(name) for name in table_names}, warehouse, run_id
    )
    return load_status_df


def _parse(inbox: DataFrame, **parse_options: bool) -> dict[str, DataFrame]:
    """Parse and materialize the five tables of all folders, using record position as `seq`."""

    def parse_table(spec: TableSpec) -> tuple[str, DataFrame]:
        df = parse_files(inbox, spec, ["folder_id"], **parse_options)
        return spec.name, snapshot(df.withColumnRenamed("position", "seq"))

    return dict(run_concurrently(inbox.sparkSession, parse_table, STAGED_SPECS))


def _find_failing_folders(spec: TableSpec, batch: Tables, history: Tables) -> DataFrame:
    """Return each `folder_id` whose file for this table violates a constraint, not deduplicated."""
    df = batch[spec.name]
    invalid_conditions = [
        expr("size(unfit_fields) > 0"),
        *map(exceeds_limit, get_size_limited_fields(spec)),
    ]
    invalid_conditions += [isnull(field.name) for field in spec.unique_keys]
    failure_dfs = [df.filter(array_contains(array(*invalid_conditions), True))]
    failure_dfs += [
        _clashes(df, history[spec.name], field.name) for field in spec.unique_keys
    ]
    if spec.references:
        folder_cols = ["folder_id"]
        batch_parent_ids = distinct_ids(batch, spec.parents, *folder_cols)
        failure_dfs.append(
            find_dangling_references(
                spec, df, folder_cols, batch_parent_ids, history, scope=folder_cols
            )
        )
    return union_all(failure_df.select("folder_id") for failure_df in failure_dfs)


def _clashes(df: DataFrame, history_df: DataFrame, key: str) -> DataFrame:
    """Find folders that duplicate a key value, or share it with a lower `folder_id` or the history."""
    key_counts_df = df.groupBy(key, "folder_id").agg(count("*").alias("copies"))
    all_keys_df = union_all([df.select(key, "folder_id"), history_df.select(key)])
    owner_folder_id = expr(
        "if(count(folder_id) = count(*), min(folder_id), NULL) AS holder"
    )
    joined_df = lookup_join(
        key_counts_df, all_keys_df.groupBy(key).agg(owner_folder_id), [key]
    )
    return joined_df.filter("copies > 1 OR NOT folder_id <=> holder")
