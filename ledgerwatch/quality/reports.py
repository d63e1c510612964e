"""Validation reports: summary counts, unresolved foreign keys and rejection root causes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from ledgerwatch.operators.groups import first_per_key
from ledgerwatch.operators.joins import (
    values_to_df,
    lookup_join,
    union_with_table_name,
    union_all,
)
from ledgerwatch.quality.quarantine import message_template, build_batch_quarantine
from ledgerwatch.quality.references import PARENT_KEY, PARENT_NAMES, union_parent_ids
from ledgerwatch.quality.validation import ValidationResult
from ledgerwatch.schema import SPECS_BY_NAME, Tables, TableSpec

ISSUE_SCHEMA = "table_name string, seq bigint, issue string, message string"

_COUNTED_VERDICTS = {
    "clean_rows": "'CLEAN'",
    "missing_rows": "'MISSING'",
    "format_rows": "'FORMAT', 'LIMIT'",
    "duplicate_rows": "'DUPLICATE'",
    "orphan_rows": "'ORPHAN', 'NO_PARENT'",
    "exists_rows": "'EXISTS'",
}


def summary(validation: ValidationResult, history: Tables) -> DataFrame:
    """Count rows by table and verdict, with a grand total row named `all`.

    Each rejected row and each unresolved parent id is one issue. A table passes if it has none.
    """
    verdicts_df = validation.verdicts().selectExpr(
        "table_name", "verdict", "verdict != 'CLEAN' AS issue"
    )
    unresolved_df = _find_unresolved_parents(validation, history).selectExpr(
        "table_name", "true AS issue"
    )
    table_names_df = values_to_df(
        verdicts_df.sparkSession, "table_name", list(validation.row_counts)
    )
    return (
        union_all([verdicts_df, unresolved_df, table_names_df])
        .rollup("table_name")
        .agg(
            expr("count(verdict) AS total_rows"),
            *[
                expr(f"count_if(verdict IN ({verdicts})) AS {alias}")
                for alias, verdicts in _COUNTED_VERDICTS.items()
            ],
            expr("count_if(issue) AS issue_count"),
        )
        .withColumn("passed", expr("issue_count = 0"))
        .fillna({"table_name": "all"})
    )


def find_unresolved_references(
    validation: ValidationResult, history: Tables
) -> DataFrame:
    """Return the parent ids that orphans reference but the warehouse lacks, per child table.

    `was_delivered` distinguishes a rejected parent from one that was never sent.
    """
    rejected_ids_df = _select_rejected_rows(validation).selectExpr(
        "table_name AS parent_table", "id AS parent_id"
    )
    delivered_df = rejected_ids_df.distinct().withColumn("delivered", lit(True))
    return lookup_join(
        _find_unresolved_parents(validation, history), delivered_df, PARENT_KEY
    ).selectExpr(
        "table_name",
        "parent_table",
        "parent_id AS missing_id",
        "row_count",
        "first_seq",
        "delivered IS NOT NULL AS was_delivered",
    )


def build_issue_log(validation: ValidationResult, history: Tables) -> DataFrame:
    """Return one issue message per rejected row and one per unresolved parent id.

    An UNRESOLVED issue takes the `seq` of the first row that references the parent.
    """
    message_map_entries = ", ".join(
        f"'{name}', '{message_template('UNRESOLVED', SPECS_BY_NAME[name], SPECS_BY_NAME[name].fields[0])}'"
        for name in PARENT_NAMES
    )
    unresolved_df = _find_unresolved_parents(validation, history).selectExpr(
        "table_name",
        "first_seq AS seq",
        "'UNRESOLVED' AS issue",
        f"map({message_map_entries})[parent_table] AS message",
    )
    rejected_df = build_batch_quarantine(validation).withColumnRenamed(
        "verdict", "issue"
    )
    return rejected_df.select(*unresolved_df.columns).unionByName(unresolved_df)


def trace_root_causes(validation: ValidationResult) -> DataFrame:
    """Trace each orphan to its parent's first staged row, continuing if that is also an orphan.

    The root verdict is ABSENT if no row has the id. Two joins reach every root, because accounts
    and devices reference customers, which have no parent.
    """
    rejected_df = _select_rejected_rows(validation)
    # An orphan's missing parent id has no CLEAN row, so its first row must be a rejected one.
    first_parent_rows_df = first_per_key(
        rejected_df.filter(col("table_name").isin(*PARENT_NAMES)),
        ["table_name", "id"],
        "seq",
    ).selectExpr(
        "table_name AS parent_table",
        "id AS parent_id",
        "struct(seq, verdict, parent_table, parent_id) AS parent",
    )
    orphans_df = rejected_df.filter("parent_id IS NOT NULL")
    root_keys_df = lookup_join(orphans_df, first_parent_rows_df, PARENT_KEY).selectExpr(
        "table_name",
        "seq",
        "coalesce(parent.parent_table, parent_table) AS parent_table",
        "coalesce(parent.parent_id, parent_id) AS parent_id",
        "if(parent.parent_id IS NULL, 1, 2) AS depth",
    )
    return lookup_join(root_keys_df, first_parent_rows_df, PARENT_KEY).selectExpr(
        "table_name",
        "seq",
        "parent_table AS root_table",
        "parent_id AS root_id",
        "parent.seq AS root_seq",
        "coalesce(parent.verdict, 'ABSENT') AS root_verdict",
        "depth",
    )


def _select_rejected_rows(validation: ValidationResult) -> DataFrame:
    """Return rejected rows with their `id` and, for orphans, the missing parent's table and id."""

    def select_rejected(spec: TableSpec, validated_df: DataFrame) -> DataFrame:
        missing_parent_exprs = [
            expr(
                f"if(verdict IN ('ORPHAN', 'NO_PARENT') AND field = '{field.name}',"
                f" struct('{field.parent}' AS parent_table, {field.name} AS parent_id), NULL)"
            )
            for field in spec.references
        ]
        null_parent = expr(
            "CAST(NULL AS struct<parent_table: string, parent_id: bigint>)"
        )
        return (
            validated_df.filter("verdict != 'CLEAN'")
            .withColumn("missed", coalesce(*missing_parent_exprs, null_parent))
            .selectExpr("seq", f"{spec.id} AS id", "verdict", "missed.*")
        )

    return union_with_table_name(
        {s.name: select_rejected(s, df) for s, df in validation.judged.items()}
    )


def _find_unresolved_parents(
    validation: ValidationResult, history: Tables
) -> DataFrame:
    missing_parents_df = (
        _select_rejected_rows(validation)
        .filter("parent_id IS NOT NULL")
        .groupBy("table_name", *PARENT_KEY)
        .agg(count("*").alias("row_count"), F.min("seq").alias("first_seq"))
    )
    if validation.options.literal:
        # Only literal mode can mark a row as an orphan when its parent is stored.
        return lookup_join(
            missing_parents_df, union_parent_ids(history), PARENT_KEY, "left_anti"
        )
    return missing_parents_df
