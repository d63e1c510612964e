"""A bucketed index of warehouse facts that supports key lookups for batches of any size.

Only the batch's keys are shuffled, to match the existing buckets. Facts are sorted within each
bucket, so Parquet data skipping prunes the kinds, ids and dates outside the batch's range.

Each load appends a *segment* with the facts from its parts. Existing segments with small files are
merged into it unless they are much larger; other segments are merged only once the newer data is
several times their size. This keeps the segment count logarithmic and write amplification low, and
lets the bucket count grow whenever all segments are rewritten.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from ledgerwatch.operators.joins import union_all
from ledgerwatch.sources import files
from ledgerwatch.sources.datasets import estimated_bytes
from ledgerwatch.sources.facts import FACT_SCHEMA, LookupKeys, extract_facts
from ledgerwatch.sources.scratch import snapshot_with_count, snapshot
from ledgerwatch.sources.tables import RunTable, Table, empty_table

BUCKET_BYTES_SETTING = "spark.ledgerwatch.keys.bucketBytes"
"""The approximate number of bytes of warehouse data per bucket."""

MIN_BYTES_SETTING = "spark.ledgerwatch.keys.minBytes"
"""Minimum pending bytes per 256 buckets before writing a segment, which adds a file per bucket."""

_DEFAULTS = {BUCKET_BYTES_SETTING: 32 << 20, MIN_BYTES_SETTING: 16 << 20}

MIN_BUCKETS, MAX_BUCKETS = 4, 16_384

_HASHED_KEYS = 1_000_000
"""Maximum lookup keys per bucket for a shuffle hash join. Larger lookups use a sort-merge join."""

_SMALL_FILE_BYTES = 1 << 20
"""A segment with fewer warehouse bytes per bucket is cheap to rewrite and slow to scan."""

_MERGE_FAN_IN = 8
"""Segments above the small-file threshold are merged once there are this many of similar size."""

_KEY_COLUMNS = ["kind", "day", "id"]
_SCHEMA = f"{FACT_SCHEMA}, run string, day int"


@dataclass(frozen=True)
class Segment:
    """Metadata for a single write to the key table.

    Attributes:
        parts: The source parts of its facts, as `<table>/<part>`.
        size: The total size of those parts in bytes.
    """

    parts: Sequence[str]
    size: int
    buckets: int
    version: int | None = None

    def is_outgrown_by(self, newer_bytes: int) -> bool:
        """Return whether this segment should be merged with all data loaded after it."""
        if self.size < self.buckets * _SMALL_FILE_BYTES:
            return self.size <= 2 * newer_bytes
        return self.size * (_MERGE_FAN_IN - 1) <= newer_bytes


@dataclass(frozen=True)
class _BucketedTable(Table):
    buckets: int = MIN_BUCKETS

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        # Bucketed writes have to go through the catalog, which must not treat the path as a glob.
        writer = writer.option("path", folder).option("__globPaths__", "false")
        with _temp_table_name(self.spark) as name:
            writer.bucketBy(self.buckets, *_KEY_COLUMNS).sortBy(
                *_KEY_COLUMNS
            ).saveAsTable(name)


@dataclass(frozen=True)
class KeyTable:
    """An index of the facts in `tables` (keyed by table name), stored in a separate folder."""

    spark: SparkSession
    path: str
    tables: Mapping[str, RunTable]

    def find(self, wanted: LookupKeys, without_run: str | None = None) -> DataFrame:
        """Look up the facts for the `wanted` keys and materialize them in scratch space.

        Unindexed parts are read from their source tables, so the result is correct even if a load
        was interrupted before `keep_up`.
        """
        segments, unindexed_parts = self.segments()
        keys_df = _with_key_columns(wanted.keys).select(_KEY_COLUMNS)
        matched_dfs = [empty_table(self.spark, _SCHEMA)]
        with ExitStack() as stack:
            if segments:
                indexed_df = stack.enter_context(self._opened(segments)).filter(
                    _within(wanted)
                )
                key_count = sum(span.key_count for span in wanted.spans.values())
                use_hash_join = key_count <= _HASHED_KEYS * segments[0].buckets
                matched_dfs.append(
                    indexed_df.join(
                        keys_df.hint("shuffle_hash") if use_hash_join else keys_df,
                        _KEY_COLUMNS,
                        "semi",
                    )
                )
            if unindexed_parts:
                matched_dfs.append(
                    self._facts_of(unindexed_parts).join(keys_df, _KEY_COLUMNS, "semi")
                )
            facts_df = union_all(matched_dfs).filter(
                ~col("run").eqNullSafe(without_run)
            )
            original_id = expr("if(kind = 'national_ids', NULL, id)")
            return snapshot(facts_df.withColumn("id", original_id).drop("run", "day"))

    def keep_up(self) -> None:
        """Index the parts that no current segment covers, once they reach the minimum size."""
        segments, unindexed_parts = self.segments()
        size = self._size_of(unindexed_parts)
        scale_factor = math.ceil(segments[0].buckets / 256) if segments else 1
        if not unindexed_parts or size < scale_factor * self._setting(
            MIN_BYTES_SETTING
        ):
            return
        retained_segments = []
        size = size + sum(segment.size for segment in segments)
        while segments and not segments[0].is_outgrown_by(size - segments[0].size):
            retained_segments.append(segments.pop(0))
            size -= retained_segments[-1].size
        parts_to_merge = [part for segment in segments for part in segment.parts]
        self._add_segment(retained_segments, [*parts_to_merge, *unindexed_parts], size)

    def rebuild(self) -> None:
        """Rebuild the index from the source tables, replacing all segments."""
        if parts := sorted(self._parts()):
            self._add_segment([], parts, self._size_of(parts))

    def mismatches(self) -> DataFrame:
        """Return the expected (`facts`) and mismatched (`wrong`) fact counts for each `kind`.

        Missing and extra facts both count as mismatches, so a modified fact counts twice. Each run
        is compared by checksum first, and row by row only if the checksums differ.
        """
        (segments, _), empty_df = self.segments(), empty_table(self.spark, _SCHEMA)
        expected_df = actual_df = empty_df
        if segments:
            expected_df = self._facts_of(
                [part for segment in segments for part in segment.parts]
            )
            folders = [
                files.escape(f"{self.path}/version={segment.version}")
                for segment in segments
            ]
            actual_df = self.spark.read.schema(_SCHEMA).parquet(*folders)
        signed_df = union_all(
            [
                expected_df.withColumn("sign", lit(1)),
                actual_df.withColumn("sign", lit(-1)),
            ]
        )

        checksum = F.sum(
            col("sign") * xxhash64(*empty_df.columns).cast("decimal(20,0)")
        )
        runs_df = signed_df.groupBy("kind", "run").agg(
            expr("count_if(sign > 0) AS facts"), (checksum != 0).alias("differs")
        )
        runs_df, mismatch_count = snapshot_with_count(runs_df, "differs")
        count_dfs = [runs_df.selectExpr("kind", "facts", "0L AS wrong")]
        if mismatch_count:
            candidates_df = signed_df.join(
                runs_df.filter("differs"), ["kind", "run"], "semi"
            )
            count_dfs.append(
                candidates_df.groupBy(empty_df.columns).agg(
                    expr("abs(sum(sign)) wrong")
                )
            )
        sums = [F.sum(name).alias(name) for name in ("facts", "wrong")]
        return union_all(count_dfs).groupBy("kind").agg(*sums)

    def segments(self) -> tuple[list[Segment], list[str]]:
        """Return the current segments (no part replaced or withdrawn) and the unindexed parts."""
        parts, manifest = self._parts(), []
        if folder := Table(self.spark, self.path, _SCHEMA).last_folder():
            manifest = json.loads(files.read_text(self.spark, f"{folder}.txt"))
            manifest[-1]["version"] = int(folder.rpartition("=")[2])
        current_segments = [
            Segment(**entry) for entry in manifest if parts.issuperset(entry["parts"])
        ]
        return current_segments, sorted(
            parts.difference(*(segment.parts for segment in current_segments))
        )

    def unused_files(self) -> list[str]:
        """Return the data files of segments that are no longer current."""
        current_prefixes = tuple(
            f"version={segment.version}/" for segment in self.segments()[0]
        )
        data_files = files.find(self.spark, self.path, "version=*/part-*")
        return [
            f"{self.path}/{file}"
            for file in data_files
            if not file.startswith(current_prefixes)
        ]

    @contextmanager
    def _opened(self, segments: Sequence[Segment]) -> Iterator[DataFrame]:
        """Register the segments as one table. Spark knows its bucketing only while registered."""
        bucket_clause = f"CLUSTERED BY ({', '.join(_KEY_COLUMNS)}) INTO {segments[0].buckets} BUCKETS"
        partition_specs = " ".join(
            f"PARTITION (version = {segment.version})" for segment in segments
        )
        location = (
            files.qualify_path(self.spark, self.path)
            .replace("\\", r"\\")
            .replace("'", r"\'")
        )
        with _temp_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_SCHEMA}) USING parquet PARTITIONED BY (version int)"
                f" {bucket_clause} LOCATION '{location}'"
            )
            self.spark.sql(f"ALTER TABLE {name} ADD {partition_specs}")
            yield self.spark.table(name).drop("version")

    def _add_segment(
        self, retained_segments: Sequence[Segment], parts: Sequence[str], size: int
    ) -> None:
        buckets = (
            retained_segments[0].buckets
            if retained_segments
            else self._bucket_count(size)
        )
        facts_df = self._facts_of(parts).repartition(buckets, *_KEY_COLUMNS)
        manifest = json.dumps(
            [
                asdict(segment)
                for segment in [*retained_segments, Segment(parts, size, buckets)]
            ]
        )
        _BucketedTable(self.spark, self.path, _SCHEMA, buckets=buckets).write(
            facts_df, manifest
        )

    def _parts(self) -> set[str]:
        return {
            f"{name}/{part}"
            for name, table in self.tables.items()
            for part in table.parts().values()
        }

    def _size_of(self, parts: Sequence[str]) -> int:
        return sum(map(estimated_bytes, self._rows_of(parts).values()))

    def _facts_of(self, parts: Sequence[str]) -> DataFrame:
        return _with_key_columns(extract_facts(self._rows_of(parts), "run"))

    def _rows_of(self, parts: Sequence[str]) -> dict[str, DataFrame]:
        table_parts = [part.split("/", 1) for part in parts]
        return {
            name: self.tables[name].read_parts(
                [part for table_name, part in table_parts if table_name == name]
            )
            for name in dict(table_parts)
        }

    def _bucket_count(self, size: int) -> int:
        return min(
            max(MIN_BUCKETS, size // self._setting(BUCKET_BYTES_SETTING)), MAX_BUCKETS
        )

    def _setting(self, name: str) -> int:
        return int(self.spark.conf.get(name, str(_DEFAULTS[name])))


def _with_key_columns(rows: DataFrame) -> DataFrame:
    """Populate `_KEY_COLUMNS`. A national id hash collision only returns an extra fact."""
    id_expr = "coalesce(id, xxhash64(national_id))"
    day_expr = "coalesce(unix_date(txn_date), 0)"
    return rows.withColumns({"id": expr(id_expr), "day": expr(day_expr)})


def _within(wanted: LookupKeys) -> str:
    """Build a pushdown predicate that every fact for the `wanted` keys satisfies."""
    predicates = []
    for kind, (_, low, high) in wanted.spans.items():
        bounds = f"{'day' if kind == 'spend' else 'id'} BETWEEN {low} AND {high}"
        predicates.append(
            f"kind = '{kind}'" if low is None else f"kind = '{kind}' AND {bounds}"
        )
    return " OR ".join(predicates) or "false"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table. On exit, drop the table but keep its files."""
    name = f"ledgerwatch_keys_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
