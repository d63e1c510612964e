"""Integrity checks that verify a warehouse still contains the data loaded into it.

Parquet enforces no constraints, and Spark raises no error when a folder has lost or gained a
file. A missing key table file is the worst case: every later run would treat existing ids as
new. The current rows are therefore checked against three things:

    KEY, REFERENCE   the constraints, which were never enforced on imported history
    COUNT            each run's row count, as recorded by a daily run
    KEY_TABLE        the key table entries that batches use to look up the history
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ledgerwatch.functions.money import coalesce_zero
from ledgerwatch.operators.joins import values_to_df, union_all
from ledgerwatch.quality.constraints import key_violations
from ledgerwatch.schema import SPECS_BY_NAME
from ledgerwatch.session import run_concurrently
from ledgerwatch.sources.scratch import snapshot
from ledgerwatch.sources.statements import SEARCHED_TABLES
from ledgerwatch.sources.warehouse import Warehouse

_METRIC_COLUMNS = ["checked_rows", "violating_rows"]


class DamagedWarehouse(RuntimeError):
    """Raised when a warehouse fails an integrity check."""


def check_integrity(warehouse: Warehouse) -> DataFrame:
    """Check all rows of all tables. This is read-only; run it while no job is writing.

    Returns:
        Per `table_name`, `kind` of check and, for constraints, `field`: the `checked_rows`, the
        `violating_rows` and whether it `passed`. COUNT violations are the net rows each run has
        gained or lost, and KEY_TABLE violations are entries missing from either side.
    """
    checks = [lambda wh: key_violations(wh.read()), _check_row_counts, _check_key_table]
    violations_df, counts_df, key_table_df = run_concurrently(
        warehouse.spark, lambda check: snapshot(check(warehouse)), checks
    )
    violations_df = violations_df.join(
        counts_df.select("table_name", "checked_rows"), "table_name"
    )
    return union_all([violations_df, counts_df, key_table_df]).selectExpr(
        "table_name", "kind", "field", *_METRIC_COLUMNS, "violating_rows = 0 AS passed"
    )


def _check_row_counts(warehouse: Warehouse) -> DataFrame:
    actual_df = warehouse.origins().withColumn("found", lit(1))
    by_run = union_all([actual_df, warehouse.tallies()]).groupBy("table_name", "run")
    count_diff = F.abs(count("found") - coalesce_zero(F.sum("row_count")))
    run_metrics_df = by_run.agg(
        count("found").alias("checked_rows"), count_diff.alias("violating_rows")
    )
    return _summarize_by_table("COUNT", run_metrics_df)


def _check_key_table(warehouse: Warehouse) -> DataFrame:
    kind_to_table_sql = ", ".join(
        f"'{kind}', '{spec.name}'" for kind, spec in SEARCHED_TABLES.items()
    )
    columns = [
        f"map({kind_to_table_sql})[kind] table_name",
        "facts checked_rows",
        "wrong violating_rows",
    ]
    return _summarize_by_table(
        "KEY_TABLE", warehouse.keys().mismatches().selectExpr(*columns)
    )


def _summarize_by_table(kind: str, metrics_df: DataFrame) -> DataFrame:
    all_tables_df = union_all(
        [
            values_to_df(metrics_df.sparkSession, "table_name", list(SPECS_BY_NAME)),
            metrics_df,
        ]
    )
    sums = [coalesce_zero(F.sum(name)).alias(name) for name in _METRIC_COLUMNS]
    return all_tables_df.groupBy("table_name").agg(*sums).withColumn("kind", lit(kind))
