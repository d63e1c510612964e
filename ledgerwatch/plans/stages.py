"""Pipeline stages as standalone jobs: generate, validate, audit, load and publish."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from ledgerwatch.analytics.dashboard import METRICS_SCHEMA, build_dashboard_metrics
from ledgerwatch.quality.constraints import column_violations, conform, key_violations
from ledgerwatch.quality.quarantine import QUARANTINE_SCHEMA
from ledgerwatch.quality.records import write_findings
from ledgerwatch.quality.relevance import RelevantHistory
from ledgerwatch.quality.reports import ISSUE_SCHEMA
from ledgerwatch.quality.validation import Options, ValidationResult, validate
from ledgerwatch.risk.audit import ALERT_SCHEMA, audit, with_alert_ids
from ledgerwatch.risk.rules import Policy
from ledgerwatch.schema import STAGED_SPECS, STORED_SPECS, Tables
from ledgerwatch.session import run_concurrently
from ledgerwatch.sources.datasets import empty_history, get_session
from ledgerwatch.sources.json_files import write_json_batch
from ledgerwatch.sources.tables import Table
from ledgerwatch.sources.warehouse import Warehouse
from ledgerwatch.synthetic.batch import Recipe, generate

log = logging.getLogger(__name__)


class ConstraintViolation(ValueError):
    """Raised when a batch would violate warehouse constraints. No rows are loaded."""


def quarantine_table(spark: SparkSession, output: str) -> Table:
    """Return the table of rejected rows under `output`, partitioned by table name."""
    return Table(spark, f"{output}/quarantine", QUARANTINE_SCHEMA, ["table_name"])


def issue_table(spark: SparkSession, output: str) -> Table:
    """Return the issue log under `output`, covering rejected rows and their missing parents."""
    return Table(spark, f"{output}/issues", ISSUE_SCHEMA)


def alert_table(spark: SparkSession, output: str) -> Table:
    """Return the table of audit alerts under `output`."""
    return Table(spark, f"{output}/alerts", f"{ALERT_SCHEMA}, created_at timestamp_ntz")


def read_output(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Read the clean Parquet tables and alerts written by `run_validation` and `run_audit`."""
    tables = {
        s.name: Table(spark, f"{output}/clean/{s.name}", s.staged_schema)
        for s in STAGED_SPECS
    }
    tables["alerts"] = alert_table(spark, output)
    return {
        name: table.read().drop("run_date")
        for name, table in tables.items()
        if table.exists()
    }


def run_generation(spark: SparkSession, recipe: Recipe, output: str) -> Tables:
    """Generate a batch with the configured size and seed, and write it as JSON input files."""
    batch = generate(spark, recipe)
    write_json_batch(batch, output)
    return batch


def validate_and_quarantine(
    batch: Tables, history: Tables | None, output: str, options: Options = Options()
) -> ValidationResult:
    """Validate a batch and write its quarantine and issue log. Invalid rows do not fail the job."""
    spark = get_session(batch)
    history = history or empty_history(spark)
    if not options.trim_stored:
        history = RelevantHistory(batch).for_validation(history)
    validation = validate(batch, history, options)
    tables = quarantine_table(spark, output), issue_table(spark, output)
    log.info("Quarantined %d rows", write_findings(validation, history, *tables))
    return validation


def run_validation(
    batch: Tables, history: Tables | None, output: str, options: Options = Options()
) -> ValidationResult:
    """Validate a batch and write its clean tables as Parquet alongside the quarantine."""
    spark = get_session(batch)
    validation = validate_and_quarantine(batch, history, output, options)
    clean_tables = validation.clean()

    def write_clean_table(name: str) -> None:
        df = clean_tables[name]
        clean_count = Table(spark, f"{output}/clean/{name}", df.schema.toDDL()).write(
            df
        )
        log.info(
            "Clean %s: %d of %d rows",
            name,
            clean_count,
            validation.row_counts.get(name, clean_count),
        )

    run_concurrently(spark, write_clean_table, clean_tables)
    return validation


def run_audit(
    batch: Tables,
    history: Tables | None,
    output: str,
    policy: Policy = Policy(),
    literal: bool = False,
) -> DataFrame:
    """Audit a batch, write the alert table (even if empty) and return its contents."""
    alerts = alert_table(get_session(batch), output)
    history = history and RelevantHistory(batch).for_audit(history)
    log.info("Raised %d alerts", alerts.write(audit(batch, history, policy, literal)))
    return alerts.read()


def run_load(batch: Tables, warehouse: Warehouse, run_id: str) -> dict[str, int]:
    """Check a clean batch against the warehouse's constraints, then append it.

    Tables that this run has already appended are skipped, so a load can be safely retried or
    resumed. Alerts are assigned new IDs.

    Returns:
        The number of rows appended to each table.

    Raises:
        ConstraintViolation: If a value does not fit its column, or a row violates a unique key
            or foreign key constraint.
    """
    already_appended = warehouse.appended_by(run_id)
    specs = [
        spec
        for spec in STORED_SPECS
        if spec.name in batch and spec.name not in already_appended
    ]
    tables = {spec.name: conform(spec, batch[spec.name]) for spec in specs}
    history = dict(RelevantHistory(tables).for_load(warehouse.read()))
    if "alerts" in tables:
        tables["alerts"] = with_alert_ids(
            tables["alerts"], warehouse.highest_alert_ids()
        )
        # New IDs are greater than all stored IDs, so there is no need to check for collisions.
        history["alerts"] = history["alerts"].limit(0)
    if tables:
        checks_df = key_violations(tables, history).unionByName(
            column_violations(tables)
        )
        violations = [
            f"{row.violating_rows} rows break {row.kind} on {row.table_name}.{row.field}"
            for row in checks_df.filter("NOT passed").collect()
        ]
        if violations:
            raise ConstraintViolation("; ".join(sorted(violations)))
    return append_in_dependency_order(tables, warehouse, run_id)


def append_in_dependency_order(
    tables: Tables, warehouse: Warehouse, run_id: str
) -> dict[str, int]:
    """Append parent tables before child tables so a partial load keeps referential integrity."""
    warehouse.create_tables()
    counts = warehouse.append_all(tables, run_id)
    log.info("Run %s loaded %d rows: %s", run_id, sum(counts.values()), counts)
    return counts


def load_order() -> Column:
    """Return the 1-based position of each row's `table_name` in the table load order."""
    return array_position(lit([spec.name for spec in STORED_SPECS]), col("table_name"))


def refresh_dashboard(history: Tables, output: str) -> DataFrame:
    """Atomically overwrite the dashboard metrics and return the published rows."""
    metrics_table = Table(get_session(history), output, METRICS_SCHEMA)
    log.info(
        "Published %d figures", metrics_table.write(build_dashboard_metrics(history))
    )
    return metrics_table.read()
