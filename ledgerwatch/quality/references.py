"""Referential integrity checks for missing and late-arriving parent rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lit

from ledgerwatch.operators.joins import lookup_join, union_with_table_name, union_all
from ledgerwatch.schema import STAGED_SPECS, SPECS_BY_NAME, Tables, TableSpec

PARENT_KEY = ["parent_table", "parent_id"]
CHILD_SPECS = tuple(spec for spec in STAGED_SPECS if spec.references)
PARENT_NAMES = tuple(
    dict.fromkeys(name for spec in CHILD_SPECS for name in spec.parents)
)


def find_dangling_references(
    spec: TableSpec,
    df: DataFrame,
    keep_columns: Sequence[str],
    staged: Tables,
    stored: Tables,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return each non-null foreign key in `df` that matches no staged or stored parent.

    Only the ids are joined, and foreign keys to the same table share one join.

    Args:
        keep_columns: Input columns to carry into the output, including the scope columns.
        staged, stored: Parent tables, which must not be skewed on id. A missing table is
            treated as empty.
        scope: Additional join keys on which a staged parent must match the row.

    Returns:
        `keep_columns`, the foreign key's `field`, its index (`place`) among the table's foreign
        keys, and the `parent_table` and `parent_id` that it references.
    """

    def find_unmatched(parent: str) -> DataFrame:
        id_column = SPECS_BY_NAME[parent].id
        reference_structs = ", ".join(
            f"struct({position} AS place, {field.name} AS parent_id)"
            for position, field in enumerate(spec.references)
            if field.parent == parent
        )
        unmatched_df = df.selectExpr(
            *keep_columns, f"inline(array({reference_structs}))"
        )
        unmatched_df = unmatched_df.filter("parent_id IS NOT NULL")
        parent_id_dfs = [
            tables[parent].selectExpr(*scope_columns, f"{id_column} AS parent_id")
            for tables, scope_columns in [(staged, scope), (stored, ())]
            if parent in tables
        ]
        for ids_df in (
            [union_all(parent_id_dfs)] if parent_id_dfs and not scope else parent_id_dfs
        ):
            unmatched_df = lookup_join(
                unmatched_df, ids_df, ids_df.columns, "left_anti"
            )
        return unmatched_df.withColumn("parent_table", lit(parent))

    field_names = ", ".join(f"'{field.name}'" for field in spec.references)
    return union_all(map(find_unmatched, spec.parents)).selectExpr(
        "*", f"array({field_names})[place] AS field"
    )


def distinct_ids(tables: Tables, table_names: Sequence[str], *scope: str) -> Tables:
    """Select the distinct ids of each named table, so unvalidated tables can serve as parents."""
    return {
        name: tables[name].select(*scope, SPECS_BY_NAME[name].id).distinct()
        for name in table_names
    }


def union_parent_ids(tables: Tables, *extra_columns: str) -> DataFrame:
    """Union the ids of all parent tables as `parent_table` and `parent_id`, plus extra columns."""
    return union_all(
        tables[name].selectExpr(
            f"'{name}' AS parent_table",
            f"{SPECS_BY_NAME[name].id} AS parent_id",
            *extra_columns,
        )
        for name in PARENT_NAMES
    )


def find_unknown_references(batch: Tables, history: Tables) -> DataFrame:
    """Return the batch's non-null, non-zero foreign keys that match no parent, valid or invalid."""
    staged_ids = distinct_ids(batch, PARENT_NAMES)
    unmatched_by_table = {
        spec.name: find_dangling_references(
            spec, batch[spec.name], ["seq"], staged_ids, history
        )
        for spec in CHILD_SPECS
    }
    return (
        union_with_table_name(unmatched_by_table)
        .filter("parent_id != 0")
        .selectExpr(
            "table_name", "seq", "field", "parent_table", "parent_id AS missing_id"
        )
    )


def find_early_arrivals(batch: Tables, history: Tables) -> DataFrame:
    """Return rows that arrived before a parent, with the run date their last parent arrives.

    Stored parents are always available; others are available from the first run with their id.
    `release_date` is null if a parent never arrives. Rows with a null or 0 foreign key are skipped.
    """

    def find_references_not_in_history(spec: TableSpec) -> DataFrame:
        df = batch[spec.name].filter(
            " AND ".join(f"{f.name} != 0" for f in spec.references)
        )
        return find_dangling_references(spec, df, ["seq", "run_date"], {}, history)

    references_df = union_with_table_name(
        {spec.name: find_references_not_in_history(spec) for spec in CHILD_SPECS}
    )
    grouped_parents = union_parent_ids(batch, "run_date").groupBy(*PARENT_KEY)
    return (
        lookup_join(
            references_df,
            grouped_parents.agg(F.min("run_date").alias("arrival")),
            PARENT_KEY,
        )
        .filter("arrival IS NULL OR arrival > run_date")
        .groupBy("table_name", "seq", "run_date")
        .agg(
            expr("int(count(*)) AS awaited_references"),
            expr("if(count(arrival) = count(*), max(arrival), NULL) AS release_date"),
        )
        .withColumn("days_waited", datediff("release_date", "run_date"))
    )
