"""Data quality queries over a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ledgerwatch.operators.bloom import (
    BLOOM_SCHEMA,
    build_bloom_filter,
    probe_bloom_filter,
)
from ledgerwatch.operators.joins import union_with_table_name, union_all
from ledgerwatch.quality import duplicates, fields, references, reports
from ledgerwatch.quality.relevance import RelevantHistory
from ledgerwatch.quality.validation import (
    Options,
    ValidationResult,
    validate_table,
    validate,
)
from ledgerwatch.schema import CUSTOMERS, STAGED_SPECS, Tables
from ledgerwatch.sources.datasets import read_dataset, read_staged
from ledgerwatch.sources.scratch import new_scratch_path
from ledgerwatch.sources.tables import Table


def check_required_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return staged rows with a null, blank or 0 key."""
    batch = read_staged(spark, sf_dir)
    return union_with_table_name(
        {s.name: fields.find_missing_keys(s, batch[s.name]) for s in STAGED_SPECS}
    )


def check_national_id_format(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim each staged national id and check that it has twelve digits."""
    customers = read_staged(spark, sf_dir)["customers"]
    return fields.check_key_format(CUSTOMERS.field("national_id"), customers)


def check_column_limits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return staged values that exceed the warehouse's length or precision limits."""
    batch = read_staged(spark, sf_dir)
    return union_with_table_name(
        {s.name: fields.find_limit_violations(s, batch[s.name]) for s in STAGED_SPECS}
    )


def check_foreign_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return staged foreign keys that match neither a staged nor a stored parent."""
    return references.find_unknown_references(*read_dataset(spark, sf_dir))


def check_existing_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return staged child rows whose id is already stored, both exact resends and conflicts."""
    batch, history = read_dataset(spark, sf_dir)
    return union_with_table_name(
        {
            spec.name: duplicates.find_resent_rows(
                spec, batch[spec.name], history[spec.name]
            )
            for spec in references.CHILD_SPECS
        }
    )


def check_existing_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return staged customers whose id or national id is already stored."""
    batch, history = read_dataset(spark, sf_dir)
    return duplicates.match_existing_customers(batch["customers"], history["customers"])


def approx_existing_key_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check staged transaction ids against a saved Bloom filter of the stored ids."""
    batch, history = read_dataset(spark, sf_dir)
    bloom_table = Table(spark, new_scratch_path(spark, "stored-ids"), BLOOM_SCHEMA)
    bloom_table.write(build_bloom_filter(history["transactions"], "transaction_id"))
    grouped_by_id = (
        batch["transactions"].filter("transaction_id != 0").groupBy("transaction_id")
    )
    id_counts = grouped_by_id.agg(count("*").alias("row_count"))
    return probe_bloom_filter(
        id_counts, "transaction_id", bloom_table.read(), "maybe_stored"
    )


def dedup_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate staged customers on two unique keys; a rejected row reserves neither key."""
    return duplicates.deduplicate_customers(read_staged(spark, sf_dir)["customers"])


def dedup_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate transactions by id, keeping the first row whose accounts and device exist."""
    return duplicates.deduplicate_transactions(*read_dataset(spark, sf_dir))


def duplicate_key_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether the rows of each duplicate id are exact copies or conflicting versions."""
    batch = read_staged(spark, sf_dir)
    return union_with_table_name(
        {s.name: duplicates.find_key_conflicts(s, batch[s.name]) for s in STAGED_SPECS}
    )


def validate_customers_with_username(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate customers with username as a third required, unique key."""
    batch, history = read_dataset(spark, sf_dir)
    validated_df = validate_table(
        CUSTOMERS.with_unique_key("username"),
        batch["customers"],
        parents={},
        history=history,
        options=Options(trim_stored=True),
    )
    return validated_df.select("seq", "verdict", "field")


def quality_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total, clean and rejected rows by table and reason, and report if the batch passed."""
    batch, history = read_dataset(spark, sf_dir)
    return reports.summary(_run_batch_validation(batch, history), history)


def quality_issues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a message for every issue counted in the summary, including unresolved parents."""
    batch, history = read_dataset(spark, sf_dir)
    return reports.build_issue_log(_run_batch_validation(batch, history), history)


def unresolved_foreign_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the missing parent ids of rejected rows, so the source system can send them."""
    batch, history = read_dataset(spark, sf_dir)
    return reports.find_unresolved_references(
        _run_batch_validation(batch, history), history
    )


def rejection_root_causes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each orphan row through cascading rejections to its root cause."""
    return reports.trace_root_causes(
        _run_batch_validation(*read_dataset(spark, sf_dir))
    )


def _run_batch_validation(batch: Tables, history: Tables) -> ValidationResult:
    return validate(batch, RelevantHistory(batch).for_validation(history))
