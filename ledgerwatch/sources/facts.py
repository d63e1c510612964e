"""Lookup keys extracted from a batch, and the matching facts from the history.

Checks and rules never need full stored rows. A *key* is a `kind` and an `id`. A *fact* is a key
that exists in the history, together with a few associated values:

    customers, transactions, auth_logs, alerts   the id exists
    devices                                      the id exists; includes `is_verified`
    accounts                                     the id exists; includes `owner_id`
    national_ids                                 the `national_id` exists; `id` is null
    owners                                       the customer owns a stored account
    spend                                        the account sent `stored_spend` on `txn_date`
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ledgerwatch.functions.money import TOTAL_TYPE, total
from ledgerwatch.functions.text import strip
from ledgerwatch.operators.joins import union_all
from ledgerwatch.schema import STORED_SPECS, FieldType, Tables, TableSpec
from ledgerwatch.sources.datasets import LazyTables, get_session
from ledgerwatch.sources.scratch import snapshot
from ledgerwatch.sources.tables import empty_table

FACT_SCHEMA = (
    "kind string, id bigint, txn_date date, national_id string, is_verified boolean,"
    f" owner_id bigint, stored_spend {TOTAL_TYPE}"
)

# Table name -> (additional fact kinds used to rebuild its rows, column expressions to select).
_HISTORY_FACT_MAPPING = {
    "customers": (["national_ids"], ["national_id"]),
    "devices": ([], ["is_verified"]),
    "accounts": (["owners"], ["if(kind = 'owners', id, owner_id) AS customer_id"]),
    "transactions": (
        ["spend"],
        [
            "if(kind = 'spend', id, NULL) AS from_account_id",
            "stored_spend AS amount",
            "CAST(txn_date AS timestamp_ntz) AS ts",
        ],
    ),
}


class KeyRange(NamedTuple):
    """The count and min/max of one kind's keys: epoch days for spend, otherwise ids."""

    key_count: int
    low: int | None
    high: int | None


@dataclass(frozen=True)
class LookupKeys:
    """The distinct lookup keys of a batch.

    Attributes:
        keys: A materialized DataFrame of `kind`, `id`, `txn_date` and `national_id`.
        spans: The key range of each kind that has at least one key.
    """

    keys: DataFrame
    spans: dict[str, KeyRange]

    @classmethod
    def by(cls, batch: Tables, use_raw_values: bool = False) -> LookupKeys:
        """Extract a batch's unique keys, foreign keys and (sending account, date) pairs.

        Args:
            use_raw_values: Match keys as a load does, keeping 0 and untrimmed strings. Otherwise
                strings are trimmed, and 0 and blank strings are dropped like nulls.
        """
        specs = [spec for spec in STORED_SPECS if spec.name in batch]
        keys_df = union_all(
            _extract_lookup_keys(spec, batch[spec.name], use_raw_values)
            for spec in specs
        )
        has_key = "id IS NOT NULL OR national_id IS NOT NULL"
        keys_df = keys_df.filter(
            has_key if use_raw_values else "id != 0 OR national_id != ''"
        )
        keys_df = snapshot(
            keys_df.filter("kind != 'spend' OR txn_date IS NOT NULL").distinct()
        )
        range_col = expr("coalesce(unix_date(txn_date), id)")
        key_stats = (
            keys_df.groupBy("kind")
            .agg(count("*"), F.min(range_col), F.max(range_col))
            .collect()
        )
        return cls(
            keys_df, {kind: KeyRange(*stats) for kind, *stats in sorted(key_stats)}
        )


class SearchableTables(LazyTables):
    """The six stored tables of a source that supports key lookup pushdown through `find`.

    Attributes:
        is_remote: Whether fetching rows is so expensive that key lookups are preferable to a
            full scan, even for small tables.
    """

    def __init__(
        self,
        load_table: Callable[[TableSpec], DataFrame],
        find_facts: Callable[[LookupKeys], DataFrame],
        is_remote: bool = False,
    ):
        super().__init__(STORED_SPECS, load_table)
        self.find, self.is_remote = find_facts, is_remote


def extract_facts(tables: Tables, *lineage_cols: str) -> DataFrame:
    """Extract all facts from the stored tables, keeping the given lineage columns."""

    def select_facts(kind: str, df: DataFrame, *exprs: str) -> DataFrame:
        return df.selectExpr(f"'{kind}' AS kind", *exprs, *lineage_cols)

    value_exprs = {"devices": ["is_verified"], "accounts": ["customer_id AS owner_id"]}
    fact_dfs = [
        select_facts(
            spec.name,
            tables[spec.name],
            f"{spec.id} AS id",
            *value_exprs.get(spec.name, []),
        )
        for spec in STORED_SPECS
        if spec.name in tables
    ]
    if "customers" in tables:
        fact_dfs.append(
            select_facts("national_ids", tables["customers"], "national_id")
        )
    if "accounts" in tables:
        fact_dfs.append(
            select_facts("owners", tables["accounts"], "customer_id AS id").distinct()
        )
    if "transactions" in tables:
        key_exprs = ["from_account_id AS id", "date(ts) AS txn_date"]
        spend_df = select_facts(
            "spend", tables["transactions"], *key_exprs, "amount"
        ).filter("txn_date IS NOT NULL")
        grouped_spend = spend_df.groupBy("kind", "id", "txn_date", *lineage_cols)
        fact_dfs.append(grouped_spend.agg(total("amount").alias("stored_spend")))
    all_facts_df = union_all([empty_table(get_session(tables), FACT_SCHEMA), *fact_dfs])
    return all_facts_df.filter("id IS NOT NULL OR national_id IS NOT NULL")


def facts_to_history(facts_df: DataFrame) -> Tables:
    """Build minimal history tables for validating and auditing the batch these facts match.

    The tables contain only the columns available in the facts. An account's daily spend is
    represented as a single transaction with a null id.
    """

    def build_table(spec: TableSpec) -> DataFrame:
        extra_kinds, column_exprs = _HISTORY_FACT_MAPPING.get(spec.name, ([], []))
        df = facts_df.filter(col("kind").isin(spec.name, *extra_kinds))
        return df.selectExpr(
            f"if(kind = '{spec.name}', id, NULL) AS {spec.id}", *column_exprs
        )

    return LazyTables(STORED_SPECS, build_table)


def _extract_lookup_keys(
    spec: TableSpec, df: DataFrame, use_raw_values: bool
) -> DataFrame:
    def build_key_expr(
        kind: str,
        id_expr: str = "NULL",
        ts_expr: str = "NULL",
        national_id_expr: str = "string(NULL)",
    ) -> str:
        return f"struct('{kind}' kind, bigint({id_expr}) id, date({ts_expr}) txn_date, {national_id_expr} national_id)"

    key_exprs = [
        build_key_expr(f.parent or spec.name, f.name)
        for f in spec.keys
        if f.kind is FieldType.ID
    ]
    if spec.name == "customers":
        df = (
            df if use_raw_values else df.withColumn("national_id", strip("national_id"))
        )
        key_exprs.append(build_key_expr("national_ids", national_id_expr="national_id"))
    elif spec.name == "transactions":
        key_exprs.append(build_key_expr("spend", "from_account_id", "ts"))
    elif spec.name == "alerts":
        key_exprs.append(build_key_expr("owners", "customer_id"))
    return df.selectExpr(f"inline(array({', '.join(key_exprs)}))")
