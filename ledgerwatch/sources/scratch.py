"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet rather than cached: they survive executor
loss, truncate the lineage of iterative jobs, and give Spark accurate sizes for join planning.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from ledgerwatch.session import is_local
from ledgerwatch.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Snapshots are short-lived and fully scanned, so statistics and dictionary-encoded ids only slow writes.
_FAST_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}

_application_folders: dict[tuple[str, str | None], str] = {}
_application_folders_lock = threading.Lock()
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, kept until the application ends."""
    folder = _block_folder.get() or _get_application_folder(spark)
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder within the context and delete it on exit.

    Intended for jobs that write all their results: snapshots taken inside are unreadable after exit.
    """
    folder = new_scratch_path(spark, "block")
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)
        file_system, hadoop_path = files.resolve(spark, folder)
        file_system.delete(hadoop_path, True)


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialize the rows as Parquet and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "snapshot")
    string_columns = [
        name for name, column_type in rows.dtypes if column_type == "string"
    ]
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": "true" for name in string_columns
    }
    rows.write.options(**_FAST_WRITE_OPTIONS, **dictionary_options).parquet(path)
    return spark.read.schema(rows.schema).parquet(files.escape(path))


@contextmanager
def temporary_snapshot(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a snapshot that is deleted on exit; other snapshots taken in the context are kept."""
    outer_folder = _block_folder.get()
    with temporary_scratch(rows.sparkSession):
        snapshot_df = snapshot(rows)
        _block_folder.set(outer_folder)
        yield snapshot_df


def snapshot_with_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Return a snapshot and the number of rows matching a condition, counted during the write."""
    observation = Observation()
    snapshot_df = snapshot(
        rows.observe(observation, expr(f"count_if({condition}) AS row_count"))
    )
    return snapshot_df, observation.get["row_count"]


def snapshot_by_partition(rows: DataFrame, column: str) -> dict[int, DataFrame]:
    """Write the rows partitioned by an integer column and return a DataFrame per value, in order."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "snapshot")
    rows.write.options(**_FAST_WRITE_OPTIONS).partitionBy(column).parquet(path)
    values = sorted(
        int(name.split("=")[1]) for name in files.find(spark, path, f"{column}=*")
    )
    reader = spark.read.schema(rows.drop(column).schema)
    return {
        value: reader.parquet(files.escape(f"{path}/{column}={value}"))
        for value in values
    }


def _get_application_folder(spark: SparkSession) -> str:
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    key = (spark_context.applicationId, checkpoint_dir)
    with _application_folders_lock:
        if key not in _application_folders:
            _application_folders[key] = _create_scratch_folder(spark, checkpoint_dir)
        return _application_folders[key]


def _create_scratch_folder(spark: SparkSession, checkpoint_dir: str | None) -> str:
    if checkpoint_dir:
        folder = f"{checkpoint_dir.rstrip('/')}/ledgerwatch-{uuid.uuid4().hex}"
    elif is_local(spark):
        folder = "file://" + tempfile.mkdtemp(prefix="ledgerwatch-")
    else:
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    file_system, hadoop_path = files.resolve(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder
