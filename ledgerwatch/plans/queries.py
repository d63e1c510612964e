"""Batch jobs exposed as queries over a dataset directory.

Each query runs its job end to end and returns what the job wrote. Outputs and warehouse copies
go to scratch space, so the source dataset is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct, expr, size, to_date

from ledgerwatch.functions.money import TOTAL_TYPE, total
from ledgerwatch.operators.joins import (
    values_to_df,
    lookup_join,
    union_with_table_name,
    union_all,
)
from ledgerwatch.plans import handover, inbox, stages, upkeep
from ledgerwatch.plans.integrity import check_integrity
from ledgerwatch.quality.relevance import RelevantHistory
from ledgerwatch.quality.validation import Options, validate
from ledgerwatch.risk.audit import ALERT_COLUMNS
from ledgerwatch.schema import (
    ACCOUNTS,
    STAGED_SPECS,
    SPECS_BY_NAME,
    TRANSACTIONS,
    FieldType,
    Tables,
    TableSpec,
)
from ledgerwatch.session import (
    rebind_to_session,
    clone_session,
    run_concurrently,
    get_max_task_rows,
)
from ledgerwatch.sources import json_files, json_rows
from ledgerwatch.sources.datasets import (
    read_dataset,
    read_inbox,
    read_staged,
    read_stored,
)
from ledgerwatch.sources.facts import LookupKeys, facts_to_history
from ledgerwatch.sources.key_table import MIN_BYTES_SETTING
from ledgerwatch.sources.packing import TARGET_FILE_BYTES
from ledgerwatch.sources.scratch import new_scratch_path, snapshot
from ledgerwatch.sources.tables import repartition_for_write
from ledgerwatch.sources.warehouse import (
    MONTH_COLUMN,
    TIMESTAMP_COLUMNS,
    Warehouse,
    to_warehouse_schema,
)

JDBC_URL_CONFIG_KEY = "spark.ledgerwatch.jdbc.url"

_RUN_ID = "daily"
_SUMMARY_COLUMNS = ["table_name", "id", "parent_id", "national_id", "money", "ts"]
_LOAD_ATTEMPT_SCHEMA = (
    "table_name string, attempt string, offered_rows bigint, bad_key_rows bigint,"
    " orphan_rows bigint, oversize_rows bigint, status string, final_rows bigint"
)


def validate_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the clean tables and the quarantine, and return a verdict for each staged row."""
    output = new_scratch_path(spark, "validation")
    return stages.run_validation(*read_dataset(spark, sf_dir), output).verdicts()


def validate_against_key_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the same verdicts as `validate_batch`, using only bucketed key table lookups."""
    batch, history = read_dataset(
        clone_session(spark, {MIN_BYTES_SETTING: "0"}), sf_dir
    )
    facts = _copy_to_warehouse(history, *batch).keys().find(LookupKeys.by(batch))
    return rebind_to_session(spark, validate(batch, facts_to_history(facts)).verdicts())


def validate_batch_literal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate with legacy semantics and return each row's verdict and `is_kept` flag."""
    batch, history = read_dataset(spark, sf_dir)
    output = new_scratch_path(spark, "validation")
    return stages.run_validation(
        batch, history, output, Options(literal=True)
    ).verdicts("is_kept")


def quarantine_failed_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine rejected rows and return them with their error messages and original values."""
    output = new_scratch_path(spark, "validation")
    stages.validate_and_quarantine(*read_dataset(spark, sf_dir), output)
    quarantine = stages.quarantine_table(spark, output)
    return quarantine.read().select(
        "table_name", "seq", "verdict", "message", "record_json"
    )


def audit_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all three risk rules to the staged transactions and return the alerts."""
    alerts = stages.run_audit(
        *read_dataset(spark, sf_dir), new_scratch_path(spark, "alerts")
    )
    return alerts.select(*ALERT_COLUMNS)


def audit_batch_literal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the alerts raised under legacy semantics, for comparison with past runs."""
    batch, history = read_dataset(spark, sf_dir)
    alerts = stages.run_audit(
        batch, history, new_scratch_path(spark, "alerts"), literal=True
    )
    return alerts.select(*ALERT_COLUMNS)


def dashboard_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return all dashboard metrics, computed from a single warehouse snapshot."""
    return stages.refresh_dashboard(
        read_stored(spark, sf_dir), new_scratch_path(spark, "dashboard")
    )


def merge_new_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge new transactions into the date-partitioned history and return totals per date."""
    batch, history = read_dataset(spark, sf_dir)
    table = upkeep.DatePartitionedTransactions(
        spark, new_scratch_path(spark, "transactions")
    )
    table.start_from(history["transactions"])
    table.merge(batch["transactions"])
    return (
        table.read()
        .groupBy("txn_date")
        .agg(
            expr("count_if(seq IS NULL) AS stored_rows"),
            count("seq").alias("inserted_rows"),
            total("amount").alias("total_amount"),
        )
    )


def upsert_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the staged devices and return the device table with each row's merge outcome."""
    batch, history = read_dataset(spark, sf_dir)
    table = upkeep.CurrentDevices(spark, new_scratch_path(spark, "devices"))
    table.start_from(history["devices"])
    table.merge(batch["devices"])
    return table.read()


def backfill_missed_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Re-audit the full history and return the alerts added to the alert table."""
    history = read_stored(spark, sf_dir)
    new_alerts = upkeep.backfill_alerts(history, _copy_to_warehouse(history, "alerts"))
    return new_alerts.select(
        "transaction_id", "alert_type", "customer_id", "alert_level"
    )


def release_waiting_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rows that arrived before their parents, with the run date each can be released on."""
    deferred_df = upkeep.defer_early_arrivals(
        *read_dataset(spark, sf_dir), new_scratch_path(spark, "held")
    )
    return deferred_df.drop("record_json")


def read_inbox_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each table in each inbox folder is readable, unreadable or missing."""
    return json_rows.get_file_statuses(read_inbox(spark, sf_dir))


def read_inbox_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the inbox transaction files into typed rows, with each record's position."""
    parsed_df = json_rows.parse_files(
        read_inbox(spark, sf_dir), TRANSACTIONS, ["folder_id"]
    )
    return parsed_df.withColumn("bad_values", size("unfit_fields")).drop("unfit_fields")


def validate_inbox_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each inbox folder as a separate batch and return a verdict for each record."""
    files = read_inbox(spark, sf_dir)
    history = read_stored(spark, sf_dir)
    verdicts = inbox.validate_folders(
        files, history, new_scratch_path(spark, "folders")
    ).verdicts()
    return verdicts.selectExpr(
        "folder_id", "table_name", "seq AS position", "verdict", "field"
    )


def load_inbox_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the inbox folders without cleaning them and report which tables were loaded."""
    warehouse = _copy_to_warehouse(
        read_stored(spark, sf_dir), *[spec.name for spec in STAGED_SPECS]
    )
    return inbox.load_folders(read_inbox(spark, sf_dir), warehouse, _RUN_ID)


def export_transactions_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the stored transactions through the JSON input format."""
    stored_df = read_stored(spark, sf_dir)["transactions"]
    export_dir = new_scratch_path(spark, "export")
    json_files.write_json_batch({"transactions": stored_df}, export_dir)
    exported_df = json_files.json_lines_table(
        spark, f"{export_dir}/transactions", TRANSACTIONS
    ).read()
    renamed_df = (
        exported_df.drop("seq")
        .toDF(*TRANSACTIONS.columns)
        .withColumnRenamed("ts", "ts_text")
    )
    return renamed_df.withColumn("amount", col("amount").cast(FieldType.MONEY.value))


def compact_warehouse(
    spark: SparkSession, sf_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Copy the month-partitioned tables as daily files, compact them and return monthly stats."""
    history = read_stored(spark, sf_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    specs = [SPECS_BY_NAME[name] for name in TIMESTAMP_COLUMNS]

    def write_daily_files(spec: TableSpec) -> None:
        df = to_warehouse_schema(spec, history[spec.name]).withColumn(
            "day", to_date(TIMESTAMP_COLUMNS[spec.name])
        )
        files_per_day = df.groupBy("day").agg(
            ceil(count("*") / get_max_task_rows(spark)).alias("files")
        )
        warehouse.table(spec).part(_RUN_ID).write(
            repartition_for_write(df, "day", snapshot(files_per_day)).drop("day")
        )

    def get_monthly_stats() -> DataFrame:
        columns = [f"{MONTH_COLUMN} AS month", "input_file_name() AS file"]
        tables = {
            s.name: warehouse.table(s).read().selectExpr(*columns, f"{s.id} id")
            for s in specs
        }
        by_month = union_with_table_name(tables).groupBy("table_name", "month")
        return by_month.agg(
            count("*").alias("row_count"),
            F.sum(col("id").cast("decimal(38,0)")).alias("id_sum"),
            count_distinct("file").alias("files"),
        )

    run_concurrently(spark, write_daily_files, specs)
    before_df = get_monthly_stats().selectExpr(
        "table_name", "month", "files AS files_before"
    )
    warehouse.compact(target_bytes)
    joined_df = lookup_join(
        get_monthly_stats(), before_df, ["table_name", "month"], match_nulls=True
    )
    return joined_df.selectExpr("* EXCEPT (files)", "files AS files_after")


def check_warehouse_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the stored tables and check the copy's keys, foreign keys, counts and key table."""
    history = read_stored(clone_session(spark, {MIN_BYTES_SETTING: "0"}), sf_dir)
    warehouse = _copy_to_warehouse(history, *history)
    warehouse.keep_tallies()
    return rebind_to_session(spark, check_integrity(warehouse))


def _query_table_totals(spark: SparkSession, spec: TableSpec) -> DataFrame:
    id_column = spec.fields[0].title
    id_sum_column = "TransactionID" if spec.name == "alerts" else id_column
    money_sums = [
        f"coalesce(sum({f.title}), 0)" for f in spec.fields if f.kind is FieldType.MONEY
    ]
    # Count distinct IDs in a subquery. In the same aggregation, Spark would keep and shuffle
    # a partial result of each sum for every ID.
    return spark.sql(f"""SELECT '{spec.title}' AS sql_name,
                   '{",".join(spark.table(spec.title).columns).lower()}' AS column_names,
                   count(*) AS row_count,
                   (SELECT count(DISTINCT {id_column}) FROM {spec.title}) AS distinct_ids,
                   coalesce(sum(CAST({id_sum_column} AS decimal(38,0))), 0) AS id_sum,
                   CAST({money_sums[0] if money_sums else "NULL"} AS {TOTAL_TYPE}) AS money
            FROM {spec.title}""")


def _get_loadable_tables(batch: Tables, history: Tables) -> Tables:
    history = RelevantHistory(batch).for_validation(history)
    return validate(batch, history, Options(check_limits=True)).clean()


def _copy_to_warehouse(history: Tables, *table_names: str) -> Warehouse:
    path = new_scratch_path(history[table_names[0]].sparkSession, "warehouse")
    return Warehouse.from_history({name: history[name] for name in table_names}, path)
