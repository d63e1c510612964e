"""The Parquet warehouse: six append-only tables, each with one part per run."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerwatch.operators.joins import union_with_table_name
from ledgerwatch.schema import (
    SPECS_BY_NAME,
    STORED_SPECS,
    TRANSACTIONS,
    Tables,
    TableSpec,
)
from ledgerwatch.session import run_concurrently
from ledgerwatch.sources import files
from ledgerwatch.sources.datasets import get_session
from ledgerwatch.sources.facts import SearchableTables
from ledgerwatch.sources.key_table import KeyTable
from ledgerwatch.sources.packing import TARGET_FILE_BYTES
from ledgerwatch.sources.tables import PendingVersion, RunTable, Table, empty_table

MONTH_COLUMN = "txn_month"
"""Partition column. Monthly, as late data would spread each run over many small daily partitions."""

TIMESTAMP_COLUMNS = {"transactions": "ts", "auth_logs": "ts", "alerts": "created_at"}
"""The timestamp column from which each time-partitioned table derives its month."""

INITIAL_RUN = "initial-state"
"""The run id of the historical data that a warehouse was initialized with."""

_NAMED_WAREHOUSE_SETTING = "spark.ledgerwatch.namedWarehouse"
_RUN_STATS_SCHEMA = "table_name string, run string, row_count bigint, highest_id bigint"


@dataclass(frozen=True)
class Warehouse:
    """A folder of warehouse tables. A table that has never been written reads as empty."""

    spark: SparkSession
    path: str

    @classmethod
    def from_history(cls, history: Tables, path: str) -> Warehouse:
        """Initialize a warehouse by writing a copy of existing tables.

        Raises:
            FileExistsError: If a run was already loaded at `path`, since it was validated against
                the history that this copy would overwrite.
        """
        warehouse = cls(get_session(history), path)
        parts = files.find(warehouse.spark, path, "*/{run=*,merged}")
        if not all(part.endswith(f"/run={INITIAL_RUN}") for part in parts):
            raise FileExistsError(f"The warehouse at {path} already has runs")
        warehouse.append_all(history, INITIAL_RUN)
        return warehouse

    def create_tables(self) -> None:
        """Create any missing tables as empty tables."""
        missing_specs = [
            spec
            for spec in STORED_SPECS
            if not files.exists(self.spark, self.table(spec).path)
        ]
        empty_tables = {
            spec.name: empty_table(self.spark, spec.stored_schema)
            for spec in missing_specs
        }
        self._show(self._draft(empty_tables, INITIAL_RUN))

    def name_tables(self) -> None:
        """Register the tables as temporary SQL views named `Customer`, `Transaction` and so on.

        The views read the warehouse files directly and are refreshed after every load, compaction
        and withdrawal in this session. Call this again to pick up changes from other sessions.
        """
        self.create_tables()
        self.spark.conf.set(_NAMED_WAREHOUSE_SETTING, files.uri(self.spark, self.path))
        self._renew_names(STORED_SPECS)

    def read(self, without_run: str | None = None) -> SearchableTables:
        """Read all six tables lazily, each as of its first access, optionally excluding one run.

        Transactions keep their month column to allow partition pruning.
        """

        def read_table(spec: TableSpec) -> DataFrame:
            df = self.table(spec).read(without_run).drop("seq")
            return df if spec is TRANSACTIONS else df.drop(MONTH_COLUMN)

        return SearchableTables(
            read_table, lambda lookup_keys: self.keys().find(lookup_keys, without_run)
        )

    def appended_by(self, run_id: str) -> dict[str, DataFrame]:
        """Return a run's rows, with their arrival order, for each table it has committed."""
        tables = {spec.name: self.table(spec) for spec in STORED_SPECS}
        return {
            n: t.read_run(run_id).drop(MONTH_COLUMN)
            for n, t in tables.items()
            if run_id in t.runs()
        }

    def origins(self) -> DataFrame:
        """Return the `table_name` and `run` of every stored row, without reading data columns."""
        return union_with_table_name(
            {s.name: self.table(s).read_with_run().select("run") for s in STORED_SPECS}
        )

    def append(self, spec: TableSpec, df: DataFrame, run_id: str) -> int:
        """Atomically append a run's rows to a table and return the row count."""
        return self.append_all({spec.name: df}, run_id)[spec.name]

    def append_all(self, tables: Tables, run_id: str) -> dict[str, int]:
        """Append a run's rows to several tables and the key table, and return the row counts.

        The tables are written concurrently and published parents first, which preserves
        referential integrity if the load is interrupted.
        """
        return self.publish(self._draft(tables, run_id))

    def prepare(
        self, tables: Tables, run_id: str, run_config: str
    ) -> dict[str, PendingVersion]:
        """Stage all of a run's remaining tables, so that the run or its restart can `publish` them.

        Args:
            run_config: Whatever determined the rows, other than the run's batch and the warehouse.
        """
        self.create_tables()
        pending_versions = self._draft(tables, run_id)
        fingerprint = self._basis(
            {name: v.folder for name, v in pending_versions.items()}, run_id, run_config
        )
        for name, version in pending_versions.items():
            self.table(SPECS_BY_NAME[name]).part(run_id).seal(version, fingerprint)
        return pending_versions

    def prepared(self, run_id: str, run_config: str) -> dict[str, PendingVersion]:
        """Recover all of an interrupted run's staged but unpublished tables, or none of them.

        The result is empty if the config differs, a file is missing, or another run was loaded or
        withdrawn, since keys, parent rows, spend and alert ids may then have changed.
        """
        parts = {spec.name: self.table(spec).part(run_id) for spec in STORED_SPECS}
        folders = {
            name: part.pending_folder()
            for name, part in parts.items()
            if not part.exists()
        }
        if not all(folders.values()):
            return {}
        fingerprint = self._basis(folders, run_id, run_config)
        pending_versions = {
            name: parts[name].sealed_draft(folder, fingerprint)
            for name, folder in folders.items()
        }
        return pending_versions if all(pending_versions.values()) else {}

    def publish(self, pending_versions: Mapping[str, PendingVersion]) -> dict[str, int]:
        """Commit staged tables, parents first, update the key table, and return the row counts."""
        counts = self._show(pending_versions)
        self.keys().keep_up()
        return counts

    def withdraw(self, run_id: str) -> None:
        """Soft-delete a run's rows, child tables first. Dependent runs are not revalidated."""
        for spec in reversed(STORED_SPECS):
            self.table(spec).part(run_id).withdraw()
            self._renew_names([spec])

    def keys(self) -> KeyTable:
        """Return the key table, which indexes the data that checks and rules look up for a batch."""
        return KeyTable(
            self.spark,
            f"{self.path}/keys",
            {s.name: self.table(s) for s in STORED_SPECS},
        )

    def tallies(self) -> DataFrame:
        """Return the `row_count` and `highest_id` of each non-empty `table_name` and `run`.

        Only parts added since the last `keep_tallies` call are scanned.
        """
        return self._tallies_of(self._parts())

    def keep_tallies(self) -> DataFrame:
        """Save and return the statistics of all runs so far."""
        stats_table = self._kept_tallies()
        parts = self._parts()
        stats_table.write(self._tallies_of(parts).coalesce(1), note=json.dumps(parts))
        return stats_table.read()

    def highest_alert_ids(self) -> DataFrame:
        """Return the highest `alert_id` of each run."""
        return (
            self.tallies()
            .filter("table_name = 'alerts'")
            .selectExpr("highest_id AS alert_id")
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> dict[str, int]:
        """Compact each table's small files, per month if partitioned; return rewritten row counts."""
        counts = run_concurrently(
            self.spark,
            lambda spec: self.table(spec).compact(target_bytes),
            STORED_SPECS,
        )
        self._renew_names(STORED_SPECS)
        return {spec.name: count for spec, count in zip(STORED_SPECS, counts)}

    def unused_files(self) -> list[str]:
        """List compacted, superseded or withdrawn data files. Call only while no job is writing."""
        tables = [*map(self.table, STORED_SPECS), self.keys()]
        return [file for table in tables for file in table.unused_files()]

    def table(self, spec: TableSpec) -> RunTable:
        """Return the `RunTable` for a spec, which stores rows in the `to_warehouse_schema` format."""
        path = f"{self.path}/{spec.name}"
        schema = f"seq bigint, {spec.stored_schema}"
        if spec.name in TIMESTAMP_COLUMNS:
            return RunTable(
                self.spark, path, f"{schema}, {MONTH_COLUMN} date", [MONTH_COLUMN]
            )
        return RunTable(self.spark, path, schema)

    def _draft(self, tables: Tables, run_id: str) -> dict[str, PendingVersion]:
        def stage_table(spec: TableSpec) -> PendingVersion:
            typed_df = to_warehouse_schema(spec, tables[spec.name])
            output_df = (
                typed_df.hint("rebalance", MONTH_COLUMN)
                if spec.name in TIMESTAMP_COLUMNS
                else typed_df
            )
            return self.table(spec).part(run_id).draft(output_df)

        specs = [spec for spec in STORED_SPECS if spec.name in tables]
        return {
            spec.name: version
            for spec, version in zip(
                specs, run_concurrently(self.spark, stage_table, specs)
            )
        }

    def _show(self, pending_versions: Mapping[str, PendingVersion]) -> dict[str, int]:
        specs = [spec for spec in STORED_SPECS if spec.name in pending_versions]
        counts = {spec.name: pending_versions[spec.name].publish() for spec in specs}
        self._renew_names(specs)
        return counts

    def _basis(self, folders: Mapping[str, str], run_id: str, run_config: str) -> str:
        """Fingerprint the run config and all warehouse parts, treating `folders` as published."""
        parts = self._parts()
        for name, folder in folders.items():
            parts[name][run_id] = folder.removeprefix(
                f"{self.table(SPECS_BY_NAME[name]).path}/"
            )
        return json.dumps([run_config, parts], sort_keys=True)

    def _renew_names(self, specs: Iterable[TableSpec]) -> None:
        registered_uri = self.spark.conf.get(_NAMED_WAREHOUSE_SETTING, None)
        if registered_uri and registered_uri == files.uri(self.spark, self.path):
            for spec in specs:
                columns = [col(field.name).alias(field.title) for field in spec.fields]
                self.table(spec).read().select(columns).createOrReplaceTempView(
                    spec.title
                )

    def _parts(self) -> dict[str, dict[str, str]]:
        return {spec.name: self.table(spec).parts() for spec in STORED_SPECS}

    def _tallies_of(self, parts: dict[str, dict[str, str]]) -> DataFrame:
        stats_table = self._kept_tallies()
        counted_parts = json.loads(stats_table.note() or "{}")
        stats_df = stats_table.read()
        new_dfs = {}
        for spec in STORED_SPECS:
            previous_parts, current_parts = (
                counted_parts.get(spec.name, {}).items(),
                parts[spec.name].items(),
            )
            if stale_runs := [run for run, _ in previous_parts - current_parts]:
                stats_df = stats_df.filter(
                    (stats_df.table_name != spec.name) | ~stats_df.run.isin(stale_runs)
                )
            if added_parts := [part for _, part in current_parts - previous_parts]:
                added_df = self.table(spec).read_parts(added_parts)
                new_dfs[spec.name] = added_df.selectExpr("run", f"{spec.id} AS id")
        if not new_dfs:
            return stats_df
        aggregates = [F.count("*").alias("row_count"), F.max("id").alias("highest_id")]
        return stats_df.unionByName(
            union_with_table_name(new_dfs).groupBy("table_name", "run").agg(*aggregates)
        )

    def _kept_tallies(self) -> Table:
        return Table(self.spark, f"{self.path}/tallies", _RUN_STATS_SCHEMA)


def to_warehouse_schema(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Cast to the warehouse types, with the arrival order (`seq`) and, if partitioned, the month."""
    seq_expr = "seq" if "seq" in df.columns else "bigint(NULL) AS seq"
    columns = [f"CAST({f.name} AS {f.kind.value}) AS {f.name}" for f in spec.fields]
    if spec.name in TIMESTAMP_COLUMNS:
        columns.append(
            f"trunc(date({TIMESTAMP_COLUMNS[spec.name]}), 'month') AS {MONTH_COLUMN}"
        )
    return df.selectExpr(seq_expr, *columns)
