"""Producer side of an inbox: writes a table of delivered files out as folders and markers."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    count,
    expr,
    lit,
    row_number,
    to_date,
    when,
)

from ledgerwatch.operators.joins import union_all
from ledgerwatch.sources import files
from ledgerwatch.streaming.inbox import MARKERS_FOLDER


def with_inbox_paths(files_df: DataFrame) -> DataFrame:
    """Add each file's inbox `path`, derived from `file_id`, `folder_id` and `file_name`.

    File names are URL-encoded to prevent path traversal. If a name is duplicated within a folder,
    the later files go to subfolders `part=2`, `part=3` and so on.
    """
    safe_name = expr(
        r"regexp_replace(left(url_encode(file_name), 200), r'\A\.*\z', '%$0')"
    )
    part_number = row_number().over(
        Window.partitionBy("folder_id", safe_name).orderBy("file_id")
    )
    subfolder = when(part_number > 1, concat(lit("part="), part_number))
    return files_df.withColumn(
        "path", concat_ws("/", "folder_id", subfolder, safe_name)
    )


def build_arrivals(files_df: DataFrame) -> DataFrame:
    """Union the output of `with_inbox_paths` with the markers derived from its `landed_at`.

    A folder is complete when its last file lands, and a day closes with its last folder.

    Returns:
        The `path`, `content`, `landed_at` and write phase (`turn`, 0 to 2) of each file and marker.
    """
    folders = files_df.groupBy("folder_id").agg(F.max("landed_at").alias("landed_at"))
    days = folders.groupBy(to_date("landed_at").alias("day"))
    days = days.agg(
        F.max("landed_at").alias("landed_at"), count("*").alias("folder_count")
    )
    ready_exprs = (
        f"'{MARKERS_FOLDER}/' || folder_id || '.ready' AS path",
        "string(landed_at) AS content",
    )
    closed_exprs = (
        f"'{MARKERS_FOLDER}/' || day || '.closed' AS path",
        "string(folder_count) AS content",
    )
    phases = [
        (files_df, ("path", "content")),
        (folders, ready_exprs),
        (days, closed_exprs),
    ]
    return union_all(
        df.selectExpr(*columns, "landed_at", f"{phase} AS turn")
        for phase, (df, columns) in enumerate(phases)
    )


def write_inbox(arrivals: DataFrame, inbox: str) -> None:
    """Write the output of `build_arrivals` to an inbox from the executors.

    Data files are written first, then folder markers, then day markers. Each file is written
    atomically. The inbox can be on any file system that Arrow can write to.
    """
    spark = arrivals.sparkSession
    files.make_folder(spark, inbox)
    uri = files.uri(spark, inbox)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                folder = posixpath.dirname(f"{root}/{path}")
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                file_system.create_dir(folder)
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_py())
                file_system.move(temp_path, f"{root}/{path}")
            yield batch.select(["path"])

    for phase in range(3):
        df = arrivals.filter(f"turn = {phase}").selectExpr(
            "path", "binary(content) AS content"
        )
        df.mapInArrow(write_files, "path string").write.mode("append").format(
            "noop"
        ).save()
