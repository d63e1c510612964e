"""Pruning of stored history to the rows relevant to a batch."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from ledgerwatch.operators.sieve import KeyBloomFilter, bloom_key_sql
from ledgerwatch.quality.fields import trim_keys
from ledgerwatch.schema import (
    ALERTS,
    STAGED_SPECS,
    SPECS_BY_NAME,
    STORED_SPECS,
    Field,
    FieldType,
    Tables,
    TableSpec,
)
from ledgerwatch.sources.datasets import LazyTables, estimated_bytes
from ledgerwatch.sources.facts import SearchableTables, LookupKeys, facts_to_history

_DAILY_SPEND_KEY = bloom_key_sql("spend", "bigint(from_account_id)", "date(ts)")


class RelevantHistory:
    """Prunes stored tables to the rows a batch needs, so shuffles scale only with batch size.

    Each stage returns the same results on the pruned tables as on the full ones. Key lookups are
    pushed down to a warehouse or database; other tables are Bloom-filtered during the scan.
    Files no larger than the batch are not pruned, since there is little to gain.
    """

    def __init__(self, batch: Tables):
        self._batch = batch
        self._delivered = {
            spec: batch[spec.name] for spec in STORED_SPECS if spec.name in batch
        }
        self._sieve: KeyBloomFilter | None = None

    def for_validation(self, history: Tables) -> Tables:
        """Return stored rows with a key that the batch duplicates or references."""
        return self._cut(history, {})

    def for_audit(self, history: Tables) -> Tables:
        """Like `for_validation`, but select transactions by the batch's accounts and dates."""
        return self._cut(history, {"transactions": [_DAILY_SPEND_KEY]})

    def for_both(self, history: Tables) -> Tables:
        """Return stored rows needed for either validation or the audit."""
        spec = SPECS_BY_NAME["transactions"]
        return self._cut(
            history,
            {spec.name: [_field_key_sql(spec, spec.fields[0]), _DAILY_SPEND_KEY]},
        )

    def for_load(self, history: Tables) -> Tables:
        """Return the rows for validation, plus accounts whose owners an alert may reference."""
        spec = SPECS_BY_NAME["accounts"]
        key_exprs = [_field_key_sql(spec, key) for key in spec.keys]
        return self._cut(history, {spec.name: key_exprs}, as_written=True)

    def _cut(
        self,
        history: Tables,
        key_overrides: dict[str, list[str]],
        as_written: bool = False,
    ) -> Tables:
        if self._delivered and self._is_worth_searching(history):
            return facts_to_history(
                history.find(LookupKeys.by(self._batch, as_written))
            )
        large_specs = [
            s
            for s in STAGED_SPECS
            if s.name in history and self._is_large(history[s.name])
        ]
        if large_specs and not self._sieve:
            self._sieve = KeyBloomFilter(
                *(_select_lookup_keys(spec, df) for spec, df in self._delivered.items())
            )

        def prune_table(spec: TableSpec) -> DataFrame:
            if spec not in large_specs:
                return history[spec.name]
            key_exprs = key_overrides.get(spec.name) or [
                _field_key_sql(spec, key) for key in spec.unique_keys
            ]
            return self._sieve.passing(history[spec.name], *key_exprs)

        return LazyTables(
            [spec for spec in STORED_SPECS if spec.name in history], prune_table
        )

    def _is_worth_searching(self, history: Tables) -> bool:
        if not isinstance(history, SearchableTables):
            return False
        return history.is_remote or any(
            self._is_large(history[spec.name]) for spec in STAGED_SPECS
        )

    @cached_property
    def _batch_bytes(self) -> int:
        return sum(map(estimated_bytes, self._delivered.values()))

    def _is_large(self, stored_df: DataFrame) -> bool:
        return bool(self._delivered) and estimated_bytes(stored_df) > self._batch_bytes


def _select_lookup_keys(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Select lookup keys, with text keys both trimmed (for validation) and raw (for loading)."""
    key_exprs = [
        _field_key_sql(spec, field)
        for field in (spec.references if spec is ALERTS else spec.keys)
    ]
    key_exprs += [_DAILY_SPEND_KEY] if spec.name == "transactions" else []
    if any(field.kind is FieldType.TEXT for field in spec.keys):
        df = df.union(trim_keys(spec, df))
    return df.selectExpr(f"explode(array({', '.join(key_exprs)}))")


def _field_key_sql(spec: TableSpec, field: Field) -> str:
    """Build a field's Bloom filter key SQL. A foreign key uses the key of the id it references."""
    owner_spec = SPECS_BY_NAME[field.parent or spec.name]
    value_sql = f"bigint({field.name})" if field.kind is FieldType.ID else field.name
    return bloom_key_sql(owner_spec.id if field.parent else field.name, value_sql)
