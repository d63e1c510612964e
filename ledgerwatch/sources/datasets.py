"""Readers for datasets: folders of `staged_*`, `stored_*` and `inbox_files` Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.schema import STAGED_SPECS, STORED_SPECS, Tables, TableSpec
from ledgerwatch.sources import files
from ledgerwatch.sources.tables import empty_table

INBOX_SCHEMA = "file_id bigint, folder_id bigint, file_name string, landed_at timestamp_ntz, content string"


class LazyTables(Mapping[str, DataFrame]):
    """Tables loaded on first access, so that a job lists only the files it reads."""

    def __init__(
        self, specs: Sequence[TableSpec], load_table: Callable[[TableSpec], DataFrame]
    ):
        self._specs = {spec.name: spec for spec in specs}
        self._open = cache(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(self._specs[name])

    def __contains__(self, name: object) -> bool:
        return name in self._specs

    def __iter__(self) -> Iterator[str]:
        return iter(self._specs)

    def __len__(self) -> int:
        return len(self._specs)


def read_staged(spark: SparkSession, folder: str) -> Tables:
    """Read the staged batch, treating missing tables as empty. Raise if all are missing."""
    staged_paths = files.find(spark, folder, "staged_*.parquet")
    if not staged_paths:
        raise FileNotFoundError(f"No staged tables in {folder}")
    return LazyTables(
        STAGED_SPECS,
        lambda spec: _read(spark, f"{folder}/staged_{spec.name}", spec.staged_schema),
    )


def read_stored(spark: SparkSession, folder: str) -> Tables:
    """Read the stored history, treating missing tables as empty. Raise if the folder is missing."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"No such folder: {folder}")
    return LazyTables(
        STORED_SPECS,
        lambda spec: _read(spark, f"{folder}/stored_{spec.name}", spec.stored_schema),
    )


def read_dataset(spark: SparkSession, folder: str) -> tuple[Tables, Tables]:
    """Read the staged batch and the history that precedes it."""
    return read_staged(spark, folder), read_stored(spark, folder)


def read_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw, unparsed JSON source files, one row per file."""
    return spark.read.schema(INBOX_SCHEMA).parquet(
        files.escape(f"{folder}/inbox_files.parquet")
    )


def empty_history(spark: SparkSession) -> Tables:
    """Return a history in which every stored table is empty."""
    return LazyTables(STORED_SPECS, lambda spec: empty_table(spark, spec.stored_schema))


def get_session(tables: Tables) -> SparkSession:
    """Return the SparkSession that the tables belong to."""
    if not tables:
        raise ValueError("The batch has no tables")
    return next(iter(tables.values())).sparkSession


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without a scan; very large if the source has no stats."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fill_missing_tables(batch: Tables) -> Tables:
    """Return all five staged tables, using an empty table for any missing from the batch."""
    spark = get_session(batch)
    empty_tables = LazyTables(
        STAGED_SPECS, lambda spec: empty_table(spark, spec.staged_schema)
    )
    return LazyTables(
        STAGED_SPECS,
        lambda spec: (batch if spec.name in batch else empty_tables)[spec.name],
    )


def _read(spark: SparkSession, path_stem: str, schema: str) -> DataFrame:
    path = f"{path_stem}.parquet"
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(files.escape(path))
