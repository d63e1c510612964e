"""Read arbitrarily large JSON array files in parallel by byte range.

Spark's text source assigns the ranges to tasks, using the closing brace as the line separator.
Files with multiple ranges are read twice: first to compute the parser state at the start of each
range, then to extract the objects. An object that spans a range boundary is reassembled from its
fragments. Every item goes through the strict parser, so a file is readable if and only if it is a
single well-formed array of objects.
"""

from __future__ import annotations

import logging
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length

from ledgerwatch.schema import TableSpec
from ledgerwatch.session import rebind_to_session, clone_session
from ledgerwatch.sources import files
from ledgerwatch.sources.json_objects import StrictJsonReader, map_partitions
from ledgerwatch.sources.json_ranges import (
    RangeStart,
    RangeSummary,
    items,
    compute_range_starts,
    summarise,
)
from ledgerwatch.sources.json_rows import object_schema, cast_fields
from ledgerwatch.sources.scratch import snapshot
from ledgerwatch.sources.tables import empty_table

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

RANGE_BYTES_SETTING = "spark.ledgerwatch.json.rangeBytes"
DEFAULT_RANGE_BYTES = 16 << 20

MAX_OBJECT_BYTES = 256 << 20
"""A larger object makes its file unreadable, as its text and values would not fit in one row."""

_SUMMARY_SCHEMA = (
    "size bigint, ends_in_string boolean, depth bigint, lowest bigint, at_lowest bigint"
)
_ITEM_SCHEMA = (
    "file int, position bigint, item string, piece_start bigint, piece binary"
)


@dataclass(frozen=True)
class ParsedArrays:
    """The result of parsing a list of JSON array files.

    Attributes:
        rows: One row per object in the readable files, with `file` (the index in the file list),
            `position` (the index within the file) and `record_json`.
        record_counts: The number of objects in each file, or None if the file is unreadable.
    """

    rows: DataFrame
    record_counts: list[int | None]


def read_json_arrays(
    spark: SparkSession,
    folder: str,
    names: Sequence[str],
    spec: TableSpec | None = None,
    text_as_written: bool = False,
) -> ParsedArrays:
    """Parse and materialize the named files. Unreadable files are logged and skipped entirely.

    Args:
        spec: If given, add this table's staged columns and `unfit_fields` to each row.
        text_as_written: Accept any JSON value verbatim in non-key text columns.
    """
    fields = spec.fields if spec else ()
    range_reader = _RangeReader(
        files.uri(spark, folder), names, [field.delivered for field in fields]
    )
    schema = f"{_ITEM_SCHEMA}, {object_schema(fields)}"

    def apply_types(df: DataFrame) -> DataFrame:
        return cast_fields(df, spec, text_as_written, as_staged=True) if spec else df

    items_df, counts_by_file = apply_types(empty_table(spark, schema)), {}
    if names:
        range_bytes = int(spark.conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES)))
        chunks_df = _read_byte_chunks(
            spark, [f"{folder}/{name}" for name in names], range_bytes
        )
        range_reader.settle_starts(chunks_df.filter(col("file_size") > range_bytes))
        items_df = rebind_to_session(
            spark,
            snapshot(apply_types(map_partitions(chunks_df, range_reader.cut, schema))),
        )
        if range_reader.starts:
            reassembled_df = map_partitions(
                _reassemble_split_items(items_df), range_reader.parse_joined, schema
            )
            items_df = items_df.unionByName(snapshot(apply_types(reassembled_df)))
        count_expr = expr("if(every(item = 'END'), max(position), NULL)")
        counts_by_file = dict(
            items_df.filter("item IN ('END', 'FAULT')")
            .groupBy("file")
            .agg(count_expr)
            .collect()
        )

    record_counts = [counts_by_file.get(index) for index in range(len(names))]
    unreadable_indices = [
        index for index, count in enumerate(record_counts) if count is None
    ]
    for name in (names[index] for index in unreadable_indices):
        log.error(
            "%s/%s is not one JSON array of objects, and counts as empty", folder, name
        )
    objects_df = items_df.filter("item = 'OBJECT'").filter(
        ~col("file").isin(unreadable_indices)
    )
    return ParsedArrays(objects_df.drop("item", "piece_start", "piece"), record_counts)


class _RangeReader:
    """File metadata and partition functions for parsing byte ranges on executors.

    Attributes:
        starts: For each multi-range file, the start state of every range, keyed by its first byte.
            The mapping is empty for a malformed file.
    """

    def __init__(self, folder_uri: str, names: Sequence[str], fields: Sequence[str]):
        self.starts: dict[int, Mapping[int, RangeStart]] = {}
        self._numbers = {
            f"{_path(folder_uri)}/{name}": index for index, name in enumerate(names)
        }
        self._fields = fields

    def settle_starts(self, chunks_df: DataFrame) -> None:
        """Compute each range's start state, collecting only one summary row per range."""

        def summarise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            return ((*key, summarise(chunks)) for key, chunks in self._ranges(batches))

        schema = f"file int, size bigint, first_byte bigint, cases array<struct<{_SUMMARY_SCHEMA}>>"
        summary_rows = map_partitions(chunks_df, summarise_partition, schema).collect()
        summaries_by_file = defaultdict(dict)
        for file, size, first_byte, cases in sorted(summary_rows):
            summaries_by_file[file, size][first_byte] = [
                RangeSummary(*case) for case in cases
            ]
        for (file, size), ranges in summaries_by_file.items():
            self.starts[file] = dict(
                zip(ranges, compute_range_starts(list(ranges.values()), size) or [])
            )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each range's parsed items and boundary fragments, up to its first parse error."""
        reader = StrictJsonReader()
        for (file, size, first_byte), chunks in self._ranges(batches):
            start = (
                self.starts[file].get(first_byte)
                if file in self.starts
                else RangeStart()
            )
            for position, text, is_complete in (
                items(chunks, start, size) if start else ()
            ):
                if not is_complete and file in self.starts:
                    yield file, position, "PIECE", first_byte, text
                    continue
                row = self._parse(reader, file, position, text if is_complete else b"")
                yield row
                if row[2] == "FAULT":
                    break

    def parse_joined(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        reader = StrictJsonReader()
        return (
            self._parse(reader, **row) for batch in batches for row in batch.to_pylist()
        )

    def _parse(
        self, reader: StrictJsonReader, file: int, position: int, text: bytes
    ) -> tuple:
        if element := reader.element(text, is_first=position == 0):
            raw_fields = reader.fields(*element, self._fields)
            return file, position, "OBJECT", None, None, element[0], *raw_fields
        return (
            file,
            position,
            "END" if reader.is_end(text, is_first=position == 0) else "FAULT",
        )

    def _ranges(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[tuple, Iterator[bytes]]]:
        """Group a partition's chunks by range key (file, file size, first byte), keeping order."""

        def iter_chunks() -> Iterator[tuple[tuple, bytes]]:
            previous_key = None
            for paths, sizes, first_bytes, texts in (
                batch.columns for batch in batches
            ):
                key_columns = np.stack([paths.dictionary_encode().indices, first_bytes])
                boundaries = np.flatnonzero(
                    np.diff(key_columns, prepend=-1).any(axis=0)
                ).tolist()
                for start, stop in pairwise([*boundaries, len(texts)]):
                    file = self._numbers[_path(paths[start].as_py())]
                    key = file, sizes[start].as_py(), first_bytes[start].as_py()
                    prefix = [] if key != previous_key and key[2] == 0 else [b""]
                    yield key, b"}".join([*prefix, *texts[start:stop].to_pylist()])
                    previous_key = key

        return (
            (key, map(itemgetter(1), group))
            for key, group in groupby(iter_chunks(), itemgetter(0))
        )


def _read_byte_chunks(
    spark: SparkSession, paths: Sequence[str], range_bytes: int
) -> DataFrame:
    """Read the bytes between closing braces, using the same range boundaries on every scan."""
    settings = {
        "spark.sql.files.maxPartitionBytes": range_bytes,
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.files.openCostInBytes": range_bytes // 256,
        "spark.sql.files.ignoreCorruptFiles": "false",
        "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 1
        + len(paths) // 100,
    }
    reader = clone_session(
        spark, {name: str(value) for name, value in settings.items()}
    ).read
    # Longer chunks are skipped, which makes their file fail the total size check later.
    reader = reader.option(
        "mapreduce.input.linerecordreader.line.maxlength", MAX_OBJECT_BYTES
    )
    text_df = reader.text(
        list(map(files.escape, paths)), lineSep="}", recursiveFileLookup=True
    )
    metadata_columns = [
        f"_metadata.{name}" for name in ("file_path", "file_size", "file_block_start")
    ]
    return text_df.select(*metadata_columns, col("value").cast("binary"))


def _reassemble_split_items(items_df: DataFrame) -> DataFrame:
    """Concatenate the fragments of each split item into `text`, which is empty if oversized."""
    item_size = F.sum(length("piece")).over(Window.partitionBy("file", "position"))
    fragments_df = items_df.filter("item = 'PIECE'").withColumn("size", item_size)
    fragment_expr = f"if(size <= {MAX_OBJECT_BYTES}, struct(piece_start, piece), NULL)"
    text_expr = f"aggregate(sort_array(collect_list({fragment_expr})).piece, X'', (text, more) -> text || more)"
    return fragments_df.groupBy("file", "position").agg(expr(f"{text_expr} AS text"))


def _path(uri: str) -> str:
    return unquote(urlsplit(uri).path).rstrip("/")
