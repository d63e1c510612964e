"""DataFrame helpers for running an operator's internal steps and attaching results to its input."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, xxhash64

from ledgerwatch.session import rebind_to_session, clone_session

_ISOLATED_SESSION_CONF = {
    # Each step is materialized to a table, so its shuffle files can be removed to free disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "parquet.block.size": str(16 << 20),
}

DOC_KEY_COLUMNS = ["id_key", "text_key"]
"""Names of the columns returned by `build_doc_keys`."""


def to_isolated_session(df: DataFrame) -> DataFrame:
    """Rebind the DataFrame to a cloned session tuned for long texts and large arrays."""
    return rebind_to_session(clone_session(df.sparkSession, _ISOLATED_SESSION_CONF), df)


def build_doc_keys() -> list[Column]:
    """Build a non-null composite document key that works even if `doc_id` is null or not unique."""
    id_key = coalesce(col("doc_id").cast("bigint"), lit(0))
    return [id_key.alias("id_key"), xxhash64("doc_id", "text").alias("text_key")]


def pack_columns(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns`, nesting all input columns in an `original` struct to avoid name clashes."""
    return df.select(struct("*").alias("original"), *columns)


def unpack_columns(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Flatten the `original` struct and add `results`, overwriting columns of the same name."""
    columns = {
        name.lower(): col("original")[name].alias(name)
        for name in df.schema["original"].dataType.names
    }
    columns.update({name: value.alias(name) for name, value in results.items()})
    return df.select(*columns.values())


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating the struct once regardless of downstream use."""
    expanded_df = pack_columns(df, inline(array(struct_col)))
    return unpack_columns(
        expanded_df, {name: col(name) for name in expanded_df.columns[1:]}
    )
