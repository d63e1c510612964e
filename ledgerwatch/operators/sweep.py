"""Stateful predicates that depend on earlier results, which built-in functions cannot express."""

from __future__ import annotations

import inspect
import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StructField, StructType

from ledgerwatch.session import get_max_task_rows

StatefulPredicate = Callable[..., bool]


def estimate_partition_count(df: DataFrame, row_count: int) -> int:
    """Return the number of partitions needed for `row_count` rows under the per-task row limit."""
    return max(1, math.ceil(row_count / get_max_task_rows(df.sparkSession)))


def range_partition_and_sort(
    df: DataFrame, num_partitions: int, order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition the rows by `order_cols` and sort within each partition."""
    return df.repartitionByRange(num_partitions, *order_cols).sortWithinPartitions(
        *order_cols
    )


def apply_stateful_predicate(
    df: DataFrame,
    predicate_factory: Callable[[], StatefulPredicate],
    input_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a boolean column by evaluating a predicate row by row within each sorted partition.

    Args:
        predicate_factory: Creates the predicate for one partition, which may keep state across rows.
        input_cols: The non-null columns passed to the predicate.
    """
    # Pickle the module by value so that executors do not need this package installed.
    cloudpickle.register_pickle_by_value(inspect.getmodule(predicate_factory))

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        predicate = predicate_factory()
        for batch in batches:
            values = [
                batch[name].to_numpy(zero_copy_only=False).tolist()
                for name in input_cols
            ]
            yield batch.append_column(
                output_col, pa.array(map(predicate, *values), pa.bool_())
            )

    schema = StructType([*df.schema, StructField(output_col, BooleanType())])
    return df.mapInArrow(evaluate_partition, schema)
