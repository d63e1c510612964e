"""Helpers for running Python functions in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import gc
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import attrgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 1 << 20
"""Target batch size in bytes for text processing. A longer text starts a new batch and is not split."""

_OUTPUT_BATCH_ROWS = 256


def slice_by_bytes(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about `batch_bytes` bytes each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // batch_bytes, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def make_scalar_udf(
    func_factory: Callable[[], Callable[[Any], Any]], result_type: str
) -> Callable:
    """Create an Arrow UDF from a per-value function that `func_factory` builds once per task."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for start in range(0, len(batch), _OUTPUT_BATCH_ROWS):
                values = _to_python_values(batch.slice(start, _OUTPUT_BATCH_ROWS))
                yield pa.array([func(value) for value in values], arrow_type)
        del func
        release_memory()

    return arrow_udf(apply, spark_type)


def make_batch_udf(
    func_factory: Callable[[], Callable[[list[str]], list]],
    result_type: str,
    batch_bytes: int,
) -> Callable:
    """Like `make_scalar_udf`, but the function takes a list of texts of about `batch_bytes` bytes."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for row_slice in slice_by_bytes(batch, batch_bytes):
                yield pa.array(func(batch[row_slice].to_pylist()), arrow_type)
                pa.default_memory_pool().release_unused()
        del func
        release_memory()

    return arrow_udf(apply, spark_type)


def release_memory() -> None:
    """Release unused memory, since the Python worker is reused for later tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[Any]], Iterable[tuple]],
    schema: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Group each partition by `keys` and stream each group through `func`, which yields tuples.

    `func` receives named tuples sorted by `order_by`, with numeric arrays as NumPy arrays, and
    controls how many rows it buffers. This does not shuffle, so repartition by `keys` first if
    each group must be processed as a whole.
    """
    column_names = df.columns
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_row = namedtuple("Row", column_names)
        inputs = (
            row
            for batch in batches
            for row in map(make_row, *map(_to_python_values, batch.columns))
        )
        groups = groupby(inputs, attrgetter(*keys))
        outputs = (row for _, group in groups for row in func(group))
        while chunk := list(islice(outputs, _OUTPUT_BATCH_ROWS)):
            columns = map(pa.array, zip(*chunk), arrow_schema.types)
            yield pa.record_batch(list(columns), schema=arrow_schema)
        release_memory()

    return df.sortWithinPartitions(*keys, *order_by).mapInArrow(apply, schema)


def split_leading_rows(
    rows: Iterator[Any], flag_column: str
) -> tuple[list[Any], Iterator[Any]]:
    """Return the leading rows where `flag_column` is true, and an iterator over the unflagged rows that follow."""
    leading_rows = []
    for is_set, group in groupby(rows, attrgetter(flag_column)):
        if not is_set:
            return leading_rows, group
        leading_rows = list(group)
    return leading_rows, iter(())


def _to_python_values(column: pa.Array) -> list:
    if not (
        pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type)
    ):
        return column.to_pylist()
    flat_values = column.values.to_numpy(zero_copy_only=False)
    bounds = pairwise(column.offsets.to_pylist())
    return [flat_values[start:stop] for start, stop in bounds]
