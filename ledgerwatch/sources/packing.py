"""Plan small-file compaction. Paths are relative to the table's folder."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from posixpath import dirname

from pyspark.sql import SparkSession

from ledgerwatch.sources import files

TARGET_FILE_BYTES = 128 << 20

MERGED = "merged"
"""The versioned folder that holds compaction output."""


@dataclass(frozen=True)
class CompactionLayout:
    """The file layout of the parts that compaction has processed.

    Attributes:
        folders: The leaf folders with at least one active file, whether original or compacted.
        replaced: The files in those folders that compaction has superseded.
        has_merged: Whether the compaction that recorded this layout wrote any data files.
    """

    parts: Sequence[str] = ()
    folders: Sequence[str] = ()
    replaced: Sequence[str] = ()
    target_bytes: int = 0
    has_merged: bool = True

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, version: str, partition_by: Sequence[str]
    ) -> CompactionLayout:
        """Load the layout from a compacted version's manifest and add that version's folders."""
        layout = cls(
            **json.loads(files.read_text(spark, f"{path}/{MERGED}/{version}.txt"))
        )
        version_folders = (
            _folders(spark, path, f"{MERGED}/{version}", partition_by)
            if layout.has_merged
            else []
        )
        return replace(layout, folders=[*layout.folders, *version_folders])

    def as_note(self) -> str:
        return json.dumps(asdict(self))

    @property
    def merged_folders(self) -> list[str]:
        return [folder for folder in self.folders if folder.startswith(f"{MERGED}/")]


def file_key(path: str) -> str:
    """Return the file's parent folder and name, which uniquely identify it within its table."""
    return "/".join(path.split("/")[-2:])


def bin_pack_files(file_sizes: Mapping[str, int], target_bytes: int) -> list[list[str]]:
    """Pack files, smallest first, into bins of up to `target_bytes`, omitting single-file bins."""
    bins, remaining_bytes = [], -1
    for file in sorted(file_sizes, key=lambda file: (file_sizes[file], file)):
        if file_sizes[file] > remaining_bytes:
            bins.append([])
            remaining_bytes = target_bytes
        bins[-1].append(file)
        remaining_bytes -= file_sizes[file]
    return [bin_files for bin_files in bins if len(bin_files) > 1]


def plan_compaction(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str],
    parts: Sequence[str],
    previous_layout: CompactionLayout,
    target_bytes: int,
) -> tuple[list[list[str]], CompactionLayout]:
    """Return the bins to merge into one file each, and the layout of the remaining files.

    Only partitions touched by new parts are listed, unless the target size has increased. An
    unpartitioned table is treated as a single partition.
    """
    new_parts = sorted(set(parts) - set(previous_layout.parts))
    new_folders = [
        folder
        for part in new_parts
        for folder in _folders(spark, path, part, partition_by)
    ]
    superseded_parts = set(previous_layout.parts) - set(parts)
    folders = [
        *(
            folder
            for folder in previous_layout.folders
            if dirname(folder) not in superseded_parts
        ),
        *new_folders,
    ]
    affected_partitions = set(
        map(
            _parse_period,
            folders if target_bytes > previous_layout.target_bytes else new_folders,
        )
    )

    replaced_files, sizes_by_partition = set(previous_layout.replaced), defaultdict(
        dict
    )
    for folder in (
        folder for folder in folders if _parse_period(folder) in affected_partitions
    ):
        for name, size in files.get_file_sizes(
            spark, f"{path}/{folder}", "part-*"
        ).items():
            if f"{folder}/{name}" not in replaced_files:
                sizes_by_partition[_parse_period(folder)][f"{folder}/{name}"] = size
    bins = [
        bin_files
        for sizes in sizes_by_partition.values()
        for bin_files in bin_pack_files(sizes, target_bytes)
    ]

    replaced_files.update(*bins)
    active_folders = {
        dirname(file)
        for sizes in sizes_by_partition.values()
        for file in sizes.keys() - replaced_files
    }
    active_folders.update(
        folder for folder in folders if _parse_period(folder) not in affected_partitions
    )
    replaced_files = sorted(
        file for file in replaced_files if dirname(file) in active_folders
    )
    return bins, CompactionLayout(
        [*previous_layout.parts, *new_parts],
        sorted(active_folders),
        replaced_files,
        target_bytes,
        bool(bins),
    )


def _folders(
    spark: SparkSession, path: str, version: str, partition_by: Sequence[str]
) -> list[str]:
    """List the leaf folders that hold the data files of a single write."""
    if not partition_by:
        return [version]
    (column,) = partition_by
    return [
        f"{version}/{name}"
        for name in files.find(spark, f"{path}/{version}", f"{column}=*")
    ]


def _parse_period(folder: str) -> str:
    return "/".join(folder.split("/")[2:])
