"""Validation, audit and load as separate jobs that exchange data only through JSON files.

Each job reads the previous job's output folder and leaves its files in place.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerwatch.plans.stages import validate_and_quarantine, run_load
from ledgerwatch.quality.relevance import RelevantHistory
from ledgerwatch.quality.validation import Options, ValidationResult
from ledgerwatch.risk.audit import audit
from ledgerwatch.risk.rules import Policy
from ledgerwatch.schema import STAGED_SPECS, TRANSACTIONS, Tables
from ledgerwatch.sources import files
from ledgerwatch.sources.datasets import read_staged, fill_missing_tables
from ledgerwatch.sources.json_files import read_json_batch, write_json_batch
from ledgerwatch.sources.tables import empty_table
from ledgerwatch.sources.warehouse import Warehouse


def read_batch(spark: SparkSession, folder: str, keep_text: bool = True) -> Tables:
    """Read a folder's batch from staged Parquet or JSON. See `read_json_batch` for `keep_text`."""
    if files.find(spark, folder, "staged_*.parquet"):
        return read_staged(spark, folder)
    if batch := read_json_batch(spark, folder, keep_text):
        return batch
    # When validation rejects every row, it writes a quarantine but no tables.
    if not files.exists(spark, f"{folder}/quarantine"):
        raise FileNotFoundError(f"No tables in {folder}")
    return {TRANSACTIONS.name: empty_table(spark, TRANSACTIONS.staged_schema)}


def validate_folder(
    spark: SparkSession,
    folder: str,
    history: Tables,
    output_dir: str,
    options: Options = Options(check_limits=True),
) -> ValidationResult:
    """Validate a folder and write its non-empty clean tables, quarantine and issue log."""
    validation = validate_and_quarantine(
        read_batch(spark, folder), history, output_dir, options
    )
    _write_delivered_tables(validation.clean(), output_dir)
    return validation


def audit_folder(
    spark: SparkSession,
    folder: str,
    history: Tables,
    output_dir: str,
    policy: Policy = Policy(),
    literal: bool = False,
) -> None:
    """Audit a folder and write its tables and `risk_alerts` (even if empty), ready to load.

    Args:
        output_dir: The destination folder. If it is the input folder, only the alerts are written.
    """
    batch = fill_missing_tables(read_batch(spark, folder, keep_text=False))
    alerts_df = audit(batch, RelevantHistory(batch).for_audit(history), policy, literal)
    if output_dir != folder:
        _write_delivered_tables(batch, output_dir)
    write_json_batch({"alerts": alerts_df}, output_dir)


def load_folder(folder: str, warehouse: Warehouse, run_id: str) -> dict[str, int]:
    """Append a folder's tables and alerts, enforcing warehouse constraints and assigning alert ids."""
    return run_load(
        read_batch(warehouse.spark, folder, keep_text=False), warehouse, run_id
    )


def _write_delivered_tables(batch: Tables, output_dir: str) -> None:
    tables = {
        spec.name: batch[spec.name] for spec in STAGED_SPECS if spec.name in batch
    }
    write_json_batch(tables, output_dir, skip_empty=True)
