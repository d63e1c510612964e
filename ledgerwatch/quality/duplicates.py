"""Duplicate key detection, both within a batch and against the warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, struct, when

from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.quality.fields import trim_keys
from ledgerwatch.quality.references import distinct_ids
from ledgerwatch.quality.validation import validate_table
from ledgerwatch.schema import CUSTOMERS, TRANSACTIONS, Tables, TableSpec


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Accept each well-formed customer unless an earlier accepted row has its ID or national ID.

    `winner_seq` is the `seq` of the accepted row with that key, which may be the row itself.
    """
    validated_df = validate_table(CUSTOMERS, customers, parents={}, history={})
    well_formed_df = validated_df.filter("verdict IN ('CLEAN', 'DUPLICATE')")
    return trim_keys(CUSTOMERS, well_formed_df).selectExpr(
        "seq",
        "customer_id",
        "national_id",
        """CASE field WHEN 'customer_id' THEN 'DUPLICATE_ID'
                      WHEN 'national_id' THEN 'DUPLICATE_NATIONAL_ID'
                      ELSE 'ACCEPTED' END AS verdict""",
        "winner AS winner_seq",
    )


def deduplicate_transactions(batch: Tables, history: Tables) -> DataFrame:
    """Keep the first row per transaction ID whose accounts and device are staged or stored.

    Earlier rows with the same ID are marked ORPHAN, and later rows DUPLICATE.
    """
    staged_parent_ids = distinct_ids(batch, TRANSACTIONS.parents)
    stored_parents = {name: history[name] for name in TRANSACTIONS.parents}
    validated_df = validate_table(
        TRANSACTIONS, batch["transactions"], staged_parent_ids, stored_parents
    )
    return validated_df.filter("verdict != 'MISSING'").selectExpr(
        "seq",
        "transaction_id",
        "if(verdict = 'CLEAN', 'KEPT', verdict) AS verdict",
        "winner AS winner_seq",
    )


def find_key_conflicts(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Return the number of distinct versions and the differing columns for each duplicate ID."""
    value_columns = spec.columns[1:]
    duplicate_ids = (
        df.filter(f"{spec.id} != 0").groupBy(spec.id).count().filter("count > 1")
    )
    versions_df = (
        lookup_join(df, duplicate_ids, [spec.id], "left_semi")
        .groupBy(*spec.columns)
        .agg(
            count("*").alias("copies"),
            F.min("seq").alias("low"),
            F.max("seq").alias("high"),
        )
    )
    diff_conditions = {
        c: f"min({c}) != max({c}) OR count({c}) NOT IN (0, count(*))"
        for c in value_columns
    }
    return versions_df.groupBy(col(spec.id).alias("id")).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("version_count"),
        F.min("low").alias("first_seq"),
        F.max("high").alias("last_seq"),
        _concat_matching_names(diff_conditions).alias("differing_fields"),
    )


def find_resent_rows(
    spec: TableSpec, staged_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return staged rows whose ID is already stored, with the names of any changed columns."""
    value_columns = spec.columns[1:]
    previous_df = stored_df.select(spec.id, struct(*value_columns).alias("earlier"))
    changed_fields = _concat_matching_names(
        {name: f"NOT {name} <=> earlier.{name}" for name in value_columns}
    )
    return lookup_join(staged_df, previous_df, [spec.id], "inner").select(
        "seq", col(spec.id).alias("id"), changed_fields.alias("changed_fields")
    )


def match_existing_customers(staged_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return staged customers that match a stored ID or national ID, with the matched IDs.

    Uses two equi-joins because a single join with an OR condition would compare every pair of rows.
    """
    id_lookup = stored_df.selectExpr("customer_id", "customer_id AS matched_by_id")
    national_id_lookup = stored_df.groupBy("national_id").agg(
        F.min("customer_id").alias("matched_by_national_id")
    )
    joined_df = lookup_join(trim_keys(CUSTOMERS, staged_df), id_lookup, ["customer_id"])
    return (
        lookup_join(joined_df, national_id_lookup, ["national_id"])
        .filter("matched_by_id IS NOT NULL OR matched_by_national_id IS NOT NULL")
        .selectExpr(
            "seq",
            "if(matched_by_id IS NULL, 'national_id', 'customer_id') AS field",
            "matched_by_id",
            "matched_by_national_id",
        )
    )


def _concat_matching_names(conditions: Mapping[str, str]) -> Column:
    """Return a comma-separated string of the names whose SQL condition is true."""
    return concat_ws(
        ",", *[when(expr(condition), name) for name, condition in conditions.items()]
    )
