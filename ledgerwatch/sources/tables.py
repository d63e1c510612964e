"""Versioned result tables with atomic writes.

Each write goes to a new `version=N` folder. It is committed by a final `_SUCCESS` marker and stays
visible unless a `_WITHDRAWN` marker is added. Nothing is overwritten, so an interrupted job leaves
the previous state readable, and existing DataFrames are unaffected by later writes.
A table supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from posixpath import basename, dirname
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameWriter,
    Observation,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, pmod, xxhash64

from ledgerwatch.operators.joins import lookup_join, union_all
from ledgerwatch.sources import files
from ledgerwatch.sources.packing import (
    MERGED,
    TARGET_FILE_BYTES,
    CompactionLayout,
    file_key,
    plan_compaction,
)

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "ignoreNullFields": "false",
}
_FILE_KEY = "substring_index(_metadata.file_path, '/', -2)"


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that lets Spark optimize away joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def build_partition_filter(rows: DataFrame, column: str) -> Column:
    """Build a partition-pruning filter for the dates or longer periods present in `rows`.

    Calendar periods have low cardinality, so the values are safe to collect. They are collected
    as strings because Python dates cannot represent Spark's full date range.
    """
    partition_value = coalesce(col(column).cast("string"), lit(""))
    return partition_value.isin(
        [value for (value,) in rows.select(partition_value).distinct().collect()]
    )


def repartition_for_write(
    rows: DataFrame, column: str, file_counts: DataFrame
) -> DataFrame:
    """Repartition to one partition per output file, each holding a single value of `column`.

    Args:
        column: A date or longer calendar period, so that its cardinality is low.
        file_counts: One row per value of `column`, with its number of output files in `files`.
    """
    offsets_df = file_counts.withColumn(
        "end", F.sum("files").over(Window.orderBy(column))
    )
    joined_df = lookup_join(
        rows, broadcast(offsets_df), [column], "inner", match_nulls=True
    )
    partition_id = col("end") - 1 - pmod(xxhash64(*rows.columns), col("files"))
    num_partitions = file_counts.agg(F.sum("files")).first()[0] or 1
    return joined_df.repartitionById(num_partitions, partition_id.cast("int")).select(
        rows.columns
    )


def _parse_version(folder: str) -> int:
    return int(re.search(r"\bversion=(\d+)", folder).group(1))


@dataclass(frozen=True)
class PendingVersion:
    """A staged table version: written, but not yet visible to readers."""

    spark: SparkSession
    folder: str
    row_count: int

    def publish(self) -> int:
        files.write_text(self.spark, f"{self.folder}/_SUCCESS", "")
        return self.row_count


@dataclass(frozen=True)
class _BaseTable:
    """A table's location, schema and format. `schema` includes the `partition_by` columns."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    format: str = "parquet"

    def _complete(self, pattern: str) -> list[str]:
        """List the committed, non-withdrawn version folders matching a glob, oldest first."""
        markers = files.find(self.spark, self.path, f"{pattern}/_{{SUCCESS,WITHDRAWN}}")
        withdrawn = {
            dirname(marker) for marker in markers if marker.endswith("_WITHDRAWN")
        }
        return sorted(
            set(map(dirname, markers)) - withdrawn, key=lambda f: (_parse_version(f), f)
        )

    def _load(self, folders: Sequence[str], schema: str) -> DataFrame:
        if not folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        paths = [files.escape(f"{self.path}/{folder}") for folder in folders]
        return reader.load(paths, self.format).drop("version")


class Table(_BaseTable):
    """A table whose contents are fully replaced by each write."""

    def exists(self) -> bool:
        return self.last_folder() is not None

    def last_folder(self) -> str | None:
        """Return the folder of the latest committed version, if any."""
        committed_versions = self._complete("version=*")
        return f"{self.path}/{committed_versions[-1]}" if committed_versions else None

    def write(self, rows: DataFrame, note: str | None = None) -> int:
        """Commit a new version atomically with its optional note, and return the row count."""
        return self.draft(rows, note).publish()

    def draft(self, rows: DataFrame, note: str | None = None) -> PendingVersion:
        """Stage a new version without publishing it, so several tables can be committed in order."""
        versions = files.find(self.spark, self.path, "version=*")
        folder = (
            f"{self.path}/version={1 + max(map(_parse_version, versions), default=0)}"
        )
        if note is not None:
            files.write_text(self.spark, f"{folder}.txt", note)
        observation = Observation()
        writer = rows.observe(observation, expr("count(*) AS row_count")).write
        self._save(writer.options(**_WRITE_OPTIONS).format(self.format), folder)
        return PendingVersion(self.spark, folder, observation.get["row_count"])

    def seal(self, pending_version: PendingVersion, fingerprint: str) -> None:
        """Record a digest of a staged version's inputs and files, so a restarted job can publish it."""
        marker_text = f"{pending_version.row_count} {self._digest(pending_version.folder, fingerprint)}"
        files.write_text(self.spark, f"{pending_version.folder}/_SEALED", marker_text)

    def pending_folder(self) -> str | None:
        """Return the folder of the latest version if it is sealed but unpublished."""
        if not (versions := files.find(self.spark, self.path, "version=*")):
            return None
        folder = f"{self.path}/version={max(map(_parse_version, versions))}"
        markers = files.find(self.spark, folder, "_{SEALED,SUCCESS}")
        return folder if markers == ["_SEALED"] else None

    def sealed_draft(self, folder: str, fingerprint: str) -> PendingVersion | None:
        """Return the staged version in `folder` if its input fingerprint and file list still match."""
        row_count, _, digest = files.read_text(
            self.spark, f"{folder}/_SEALED"
        ).partition(" ")
        is_intact = digest == self._digest(folder, fingerprint)
        return PendingVersion(self.spark, folder, int(row_count)) if is_intact else None

    def withdraw(self) -> None:
        """Soft-delete all committed versions, leaving their files in place."""
        for version in self._complete("version=*"):
            files.write_text(self.spark, f"{self.path}/{version}/_WITHDRAWN", "")

    def note(self) -> str:
        """Return the latest committed version's note, or an empty string if nothing is committed."""
        folder = self.last_folder()
        return files.read_text(self.spark, f"{folder}.txt") if folder else ""

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        return self._load(self._complete("version=*")[-1:], self.schema)

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer.partitionBy(*self.partition_by).save(folder)

    def _digest(self, folder: str, fingerprint: str) -> str:
        file_names = files.find(
            self.spark, folder, f"{'*/' * len(self.partition_by)}part-*"
        )
        return hashlib.sha256(
            "\n".join([fingerprint, *sorted(file_names)]).encode()
        ).hexdigest()


class DatePartitionedTable(Table):
    """A table partitioned by one date column; a write overwrites only the partitions it contains."""

    def read(self) -> DataFrame:
        (column,) = self.partition_by
        committed_versions = set(self._complete("version=*"))
        latest_folders = {}
        partition_folders = files.find(self.spark, self.path, f"version=*/{column}=*")
        for folder in sorted(partition_folders, key=_parse_version):
            version, partition = folder.split("/")
            if version in committed_versions:
                latest_folders[partition] = folder
        return self._load(list(latest_folders.values()), self.schema)


class RunTable(_BaseTable):
    """A table that appends one part per run. A rerun overwrites its own part."""

    def part(self, run_id: str | int) -> Table:
        """Return the sub-table that a run writes to."""
        if run_id == "":
            raise ValueError("A run id cannot be empty")
        path = f"{self.path}/run={quote(str(run_id), safe='')}"
        return Table(self.spark, path, self.schema, self.partition_by, self.format)

    def parts(self) -> dict[str, str]:
        """Map each run id to the folder of its latest committed version."""
        return {
            _parse_run(folder): folder for folder in self._complete("run=*/version=*")
        }

    def runs(self) -> set[str]:
        """Return the ids of the runs with a committed part."""
        return set(self.parts())

    def started_runs(self) -> set[str]:
        """Return the ids of all runs that started a write, even if uncommitted or withdrawn."""
        return set(map(_parse_run, files.find(self.spark, self.path, "run=*")))

    def read(self, without_run: str | int | None = None) -> DataFrame:
        """Read the rows of all runs, optionally excluding one."""
        excluded_runs = [] if without_run is None else [str(without_run)]
        return self.read_with_run(excluded_runs).drop("run")

    def read_run(self, run_id: str) -> DataFrame:
        """Read the rows of a single run."""
        return self.read_parts(
            [p for run, p in self.parts().items() if run == run_id]
        ).drop("run")

    def read_with_run(self, without_runs: Collection[str] = ()) -> DataFrame:
        """Read all runs except `without_runs`, with the run id in a string `run` column."""
        return self.read_parts(
            [p for run, p in self.parts().items() if run not in without_runs]
        )

    def read_parts(self, parts: Collection[str]) -> DataFrame:
        """Read the given parts with their `run` column, from original or compacted files."""
        layout, parts = self._layout(), set(parts)
        new_parts = sorted(parts - set(layout.parts))
        tracked_parts = parts & set(layout.parts)
        scans = []
        if retained_folders := [
            folder for folder in layout.folders if _parse_part(folder) in tracked_parts
        ]:
            scans.append(self._scan_parts(retained_folders))
        if tracked_parts and layout.merged_folders:
            merged_df = self._scan_merged(layout.merged_folders)
            reads_all_parts = len(tracked_parts) == len(layout.parts)
            scans.append(
                merged_df
                if reads_all_parts
                else merged_df.filter(col("part").isin(sorted(tracked_parts)))
            )
        if layout.replaced:
            # Spark applies this filter during file listing, so replaced files are never opened.
            is_replaced = expr(_FILE_KEY).isin(sorted(map(file_key, layout.replaced)))
            scans = [scan.filter(~is_replaced) for scan in scans]
        return union_all(
            [self._scan_parts(new_parts), *(scan.drop("part") for scan in scans)]
        )

    def compact(
        self, target_bytes: int = TARGET_FILE_BYTES, without_run: int | None = None
    ) -> int:
        """Compact small files, per partition if partitioned, and return the number of rows rewritten.

        Only partitions with new files are considered, and a file is rewritten only if it can be
        combined with others within the target size. Readers switch to the new files atomically;
        the old files are not deleted.
        """
        excluded_run = None if without_run is None else str(without_run)
        parts = [part for run, part in self.parts().items() if run != excluded_run]
        old_layout = self._layout()
        if set(parts) <= set(old_layout.parts) and (
            not parts or target_bytes <= old_layout.target_bytes
        ):
            return 0
        partition_by = self.partition_by
        bins, new_layout = plan_compaction(
            self.spark, self.path, partition_by, parts, old_layout, target_bytes
        )
        merged_table = self._merged()
        compacted_df = (
            self._packed(bins, parts)
            if bins
            else empty_table(self.spark, merged_table.schema)
        )
        return merged_table.write(compacted_df, note=new_layout.as_note())

    def unused_files(self) -> list[str]:
        """List the data files that new readers no longer use, for a retention policy to delete.

        The result includes the files of any write still in progress.
        """
        layout = self._layout()
        parts = set(self.parts().values())
        active_folders = {
            *layout.merged_folders,
            *(f for f in layout.folders if _parse_part(f) in parts),
        }
        new_parts = parts - set(layout.parts)
        replaced_files = set(layout.replaced)
        pattern = f"*/version=*/{'*/' * len(self.partition_by)}part-*"
        return [
            f"{self.path}/{file}"
            for file in files.find(self.spark, self.path, pattern)
            if file in replaced_files
            or not (dirname(file) in active_folders or _parse_part(file) in new_parts)
        ]

    def _packed(self, bins: Sequence[Sequence[str]], parts: Sequence[str]) -> DataFrame:
        """Read the bin-packed files into one partition per bin, keeping only rows of current parts."""
        bin_ids = {
            file: bin_id for bin_id, bin_files in enumerate(bins) for file in bin_files
        }
        merged_files = {file for file in bin_ids if file.startswith(f"{MERGED}/")}
        sources = [
            (self._scan_parts, bin_ids.keys() - merged_files),
            (self._scan_merged, merged_files),
        ]
        scans = [scan(sorted(paths)) for scan, paths in sources if paths]
        df = union_all(scan.withColumn("_file", expr(_FILE_KEY)) for scan in scans)
        plan_rows = [
            dict(_file=file_key(f), _pack=n, _part=_parse_part(f))
            for f, n in bin_ids.items()
        ]
        schema = "_file string, _pack int, _part string"
        plan_df = self.spark.createDataFrame(pa.Table.from_pylist(plan_rows), schema)
        # Safe to broadcast: one small row per input file is less than Spark's own scan metadata.
        df = df.join(broadcast(plan_df), "_file")
        df = df.withColumn(
            "part", expr("coalesce(part, _part)" if merged_files else "_part")
        )
        repartitioned_df = df.filter(col("part").isin(parts)).repartitionById(
            len(bins), "_pack"
        )
        return repartitioned_df.drop(*plan_df.columns)

    def _scan_parts(self, paths: Sequence[str]) -> DataFrame:
        return self._load(paths, f"{self.schema}, run string").selectExpr(
            "* EXCEPT (run)", "run"
        )

    def _scan_merged(self, paths: Sequence[str]) -> DataFrame:
        merged_table = self._merged()
        return merged_table._load(
            [path.removeprefix(f"{MERGED}/") for path in paths], merged_table.schema
        )

    def _merged(self) -> Table:
        schema = f"run string, part string, {self.schema}"
        return Table(
            self.spark, f"{self.path}/{MERGED}", schema, self.partition_by, self.format
        )

    def _layout(self) -> CompactionLayout:
        if folder := self._merged().last_folder():
            return CompactionLayout.read(
                self.spark, self.path, basename(folder), self.partition_by
            )
        return CompactionLayout()


def _parse_run(path: str) -> str:
    return unquote(path.split("/")[0].removeprefix("run="))


def _parse_part(path: str) -> str:
    return "/".join(path.split("/")[:2])
