"""Parse JSON into objects and values while preserving their raw text.

Spark's JSON parser normalizes its input: it strips whitespace, rounds long numbers and fails on
duplicate keys. Quarantined records must show the original text, so this step runs in Python.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PUNCTUATION = re.compile(r"[ \t\n\r]*([][{}:,]?)[ \t\n\r]*")
_ROWS_PER_BATCH = 10_000


class StrictJsonReader:
    """A strict JSON reader that preserves the raw text of numbers."""

    def __init__(self) -> None:
        self._decoder = json.JSONDecoder(
            parse_int=lambda text: ("integer", text),
            parse_float=lambda text: ("number", text),
            parse_constant=_raise_invalid_json,
        )

    def array(self, content: str | None) -> list[tuple[str, dict]] | None:
        """Parse an array of objects into (raw text, value) pairs. Return None for other input."""
        try:
            items = list(self._items(content or "", "[", "]", ","))
        except (ValueError, RecursionError):
            return None
        return items if all(isinstance(value, dict) for _, value in items) else None

    def object(self, text: str | None) -> dict | None:
        """Parse a single JSON object. Return None for other input."""
        try:
            value = self._decoder.decode(text or "")
        except (ValueError, RecursionError):
            return None
        return value if isinstance(value, dict) else None

    def element(self, item: bytes, is_first: bool) -> tuple[str, dict] | None:
        """Parse an object preceded by `[` or `,` into (raw text, value). Return None if invalid."""
        try:
            text = item.decode()
        except UnicodeDecodeError:
            return None
        token = _PUNCTUATION.match(text)
        value = (
            self.object(text[token.end() :])
            if token[1] == ("[" if is_first else ",")
            else None
        )
        return None if value is None else (text[token.end() :], value)

    def is_end(self, item: bytes, is_first: bool) -> bool:
        """Return whether the trailing bytes close the array and contain nothing else."""
        return item.translate(None, b" \t\n\r") == (b"[]" if is_first else b"]")

    def fields(self, text: str, values: dict, names: Sequence[str]) -> list[str | None]:
        """Return a flat list of each field's JSON type and text, both None if null or missing."""
        raw_fields: list[str | None] = []
        for name in names:
            value = values.get(name)
            if isinstance(value, tuple):
                raw_fields += value
            elif isinstance(value, str):
                # A JSON escape can produce a lone surrogate, which UTF-8 cannot encode.
                raw_fields += "string", value.encode(errors="replace").decode()
            elif isinstance(value, bool):
                raw_fields += "boolean", json.dumps(value)
            else:
                raw_fields += (
                    (None, None) if value is None else ("other", self._raw(text, name))
                )
        return raw_fields

    def _raw(self, text: str, name: str) -> str:
        items = list(self._items(text, "{", "}", ":,"))
        return {key: raw for (_, key), (raw, _) in zip(items[::2], items[1::2])}[name]

    def _items(
        self, text: str, opener: str, closer: str, separators: str
    ) -> Iterator[tuple[str, Any]]:
        """Yield (raw text, value) for each item of an array or object that spans all of `text`."""
        token = _PUNCTUATION.match(text)
        if token[1] != opener:
            _raise_invalid_json(text)
        if text.startswith(closer, token.end()):
            token = _PUNCTUATION.match(text, token.end())
        while token[1] != closer:
            value, value_end = self._decoder.raw_decode(text, token.end())
            yield text[token.end() : value_end], value
            token = _PUNCTUATION.match(text, value_end)
            if token[1] not in (closer, *separators):
                _raise_invalid_json(text)
        if token.end() < len(text):
            _raise_invalid_json(text)


def flat_map_column(
    df: DataFrame,
    column: str,
    parse: Callable[[StrictJsonReader, str], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Replace a text column with the zero or more rows that `parse` returns for each value."""
    passthrough_fields = [field for field in df.schema if field.name != column]
    added_schema = StructType.fromDDL(schema)
    added_fields = list(to_arrow_schema(added_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        reader = StrictJsonReader()
        for batch in batches:
            indexed_texts = enumerate(batch[column].to_pylist())
            parsed_rows = (
                (index, *row)
                for index, text in indexed_texts
                for row in parse(reader, text)
            )
            while chunk := list(islice(parsed_rows, _ROWS_PER_BATCH)):
                source_indices, *values = zip(*chunk)
                columns = {
                    field.name: batch[field.name].take(list(source_indices))
                    for field in passthrough_fields
                }
                columns |= {
                    f.name: pa.array(v, f.type) for f, v in zip(added_fields, values)
                }
                yield pa.record_batch(columns)

    return df.mapInArrow(
        process_partition, StructType([*passthrough_fields, *added_schema])
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition, padding tuples shorter than the schema with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    nulls = (None,) * len(arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        padded_rows = (row + nulls[len(row) :] for row in func(batches))
        while chunk := list(islice(padded_rows, _ROWS_PER_BATCH)):
            columns = map(pa.array, zip(*chunk), arrow_schema.types)
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _raise_invalid_json(text: str) -> None:
    raise ValueError(f"Not the expected JSON: {text[:40]}")
