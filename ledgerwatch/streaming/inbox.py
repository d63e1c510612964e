"""An inbox of delivered JSON folders, and the job that ingests it unattended.

    <folder>/customers.json ...   one array per table; additional files are one level down
    markers/<folder>.ready        the folder is complete; contains the completion timestamp
    markers/<date>.closed         no more folders are expected that day; contains the folder count

Marker files must not be empty. A ready marker without a timestamp falls back to its modification
time, and a closed marker without a count closes its day with the folders that are ready. The job
never modifies the inbox.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from ledgerwatch.operators.joins import lookup_join, union_all
from ledgerwatch.plans.daily import quarantine_of, reports_of, run_daily
from ledgerwatch.plans.outcomes import DELIVERED_ROW, loaded_rows
from ledgerwatch.quality.validation import Options
from ledgerwatch.risk.rules import Policy
from ledgerwatch.schema import STAGED_SPECS, Tables, TableSpec
from ledgerwatch.session import run_concurrently
from ledgerwatch.sources import files
from ledgerwatch.sources.json_arrays import read_json_arrays
from ledgerwatch.sources.scratch import temporary_scratch
from ledgerwatch.sources.tables import RunTable, empty_table
from ledgerwatch.sources.warehouse import Warehouse
from ledgerwatch.streaming.feeds import process_available, write_micro_batch

log = logging.getLogger(__name__)

MARKERS_FOLDER = "markers"

_RUN_PREFIX = "inbox-"
_MAX_OBJECTS_PER_FILE = 1 << 40
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FOLDER_SCHEMA = "folder string, completed_at timestamp_ntz"
_FILE_SCHEMA = (
    "table_name string, file_number bigint, folder string, path string, status string,"
    " record_count bigint"
)


class InboxRunner:
    """Runs the daily job on the completed folders of each closed day as a single batch.

    Days run oldest first, so an open day blocks later ones. A folder marked ready after its day's
    run has started is included in the next run. Each batch's folder list is persisted before
    processing, so a restart resumes with the same folders and none is loaded twice.

    Attributes:
        batches: The folders assigned to each run.
        files: The files of each run, with their status (READ or UNREADABLE) and record count.
    """

    def __init__(
        self,
        inbox: str,
        warehouse: Warehouse,
        policy: Policy = Policy(),
        markers_per_trigger: int = 10_000,
    ):
        spark = warehouse.spark
        path = f"{warehouse.path}/inbox"
        marker_schema = f"{_FOLDER_SCHEMA}, due_folders bigint, day date"
        self._markers = RunTable(spark, f"{path}/markers", marker_schema, ["day"])
        self.batches = RunTable(spark, f"{path}/batches", _FOLDER_SCHEMA)
        self.files = RunTable(spark, f"{path}/files", _FILE_SCHEMA)
        self.warehouse = warehouse
        self._spark = spark
        self._inbox = inbox
        self._checkpoint = f"{path}/checkpoint"
        self._policy = policy
        self._markers_per_trigger = markers_per_trigger

    def run(self) -> None:
        """Process all markers added since the last call."""
        if not files.exists(self._spark, self._inbox):
            raise FileNotFoundError(f"No such folder: {self._inbox}")
        if files.exists(self._spark, f"{self._inbox}/{MARKERS_FOLDER}"):
            # The default maxFileAge would skip markers over a week older than the newest one.
            source_options = {
                "maxFilesPerTrigger": self._markers_per_trigger,
                "maxFileAge": "36500d",
            }
            reader = self._spark.readStream.format("binaryFile").schema(
                _BINARY_FILE_SCHEMA
            )
            markers = reader.load(
                files.escape(f"{self._inbox}/{MARKERS_FOLDER}"), **source_options
            )
            process_available(_parse_markers(markers), self.take, self._checkpoint)

    def take(self, markers: DataFrame, number: int) -> None:
        """Persist a micro-batch of markers and run the daily job for each day that is now ready."""
        write_micro_batch(number, (self._markers, markers))
        is_closed = expr("count(folder) >= max(due_folders)")
        days = sorted(self._markers.read().groupBy("day").agg(is_closed).collect())
        started_runs = self.batches.runs()
        finished_runs = reports_of(self.warehouse).runs()
        for day, is_ready in days:
            run_id = f"{_RUN_PREFIX}{day}"
            is_superseded = run_id not in started_runs and any(
                run_id < other for other in started_runs
            )
            if run_id in finished_runs or is_superseded:
                continue
            if not is_ready:
                log.info(
                    "Waiting for the day %s to be closed with all its folders", day
                )
                return
            with temporary_scratch(self._spark):
                batch = self._read(self._folders(day, run_id), day, run_id)
                options = Options(check_values=True)
                run_daily(batch, self.warehouse, run_id, self._policy, options=options)

    def objects(self) -> DataFrame:
        """Return the outcome of each JSON object in finished runs, by `path` and `position`."""
        rejected = quarantine_of(self.warehouse).rejected.read_with_run()
        loaded = loaded_rows(self.warehouse).withColumn("verdict", lit("CLEAN"))
        outcomes = union_all([rejected.select(*DELIVERED_ROW, "verdict"), loaded])
        outcomes = outcomes.withColumn(
            "file_number", expr(f"seq div {_MAX_OBJECTS_PER_FILE}")
        )
        manifest = self.files.read_with_run(
            self.files.runs() - reports_of(self.warehouse).runs()
        )
        return lookup_join(
            outcomes, manifest, ["file_number", "run", "table_name"], "inner"
        ).selectExpr(
            "path",
            f"seq % {_MAX_OBJECTS_PER_FILE} AS position",
            "folder",
            "table_name",
            f"try_cast(substring(run, {len(_RUN_PREFIX) + 1}) AS date) AS run_date",
            *["verdict", "id", "money", "ts", "alert_types"],
        )

    def _folders(self, day: date, run_id: str) -> list[str]:
        """Return a run's folder names, sorted by completion time, then by number or name."""
        batch = self.batches.part(run_id)
        if not batch.exists():
            ready = self._markers.read().filter(
                isnotnull("folder") & (col("day") <= day)
            )
            pending = ready.join(
                self.batches.read().select("folder"), "folder", "left_anti"
            )
            batch.write(pending.select("folder", "completed_at"))
        sort_keys = ["completed_at", col("folder").try_cast("bigint"), "folder"]
        return [row.folder for row in batch.read().orderBy(sort_keys).collect()]

    def _contents(self, folders: Sequence[str]) -> list[str]:
        """List JSON files in folder order, with each folder's top-level files first."""
        top_level_paths = files.glob_subfolders(
            self._spark, self._inbox, folders, "*.json"
        )
        nested_paths = files.glob_subfolders(
            self._spark, self._inbox, folders, "*/*.json"
        )
        folder_order = {folder: index for index, folder in enumerate(folders)}
        paths = [
            *top_level_paths,
            *sorted(nested_paths, key=lambda path: (len(path), path)),
        ]
        return sorted(paths, key=lambda path: folder_order[path.split("/")[0]])

    def _read(self, folders: Sequence[str], day: date, run_id: str) -> Tables:
        """Read the folders as one batch with `seq` in input order, and write its file manifest."""

        def read_table(spec: TableSpec) -> tuple[DataFrame, list[dict]]:
            table_paths = [
                path for path in paths if path.endswith(f"/{spec.file_name}")
            ]
            arrays = read_json_arrays(
                self._spark, self._inbox, table_paths, spec, text_as_written=True
            )
            listing = [
                {
                    "table_name": spec.name,
                    "file_number": file_number,
                    "folder": path.split("/")[0],
                    "path": path,
                    "status": "UNREADABLE" if count is None else "READ",
                    "record_count": count or 0,
                }
                for file_number, (path, count) in enumerate(
                    zip(table_paths, arrays.record_counts)
                )
            ]
            seq = expr(f"file * {_MAX_OBJECTS_PER_FILE} + position")
            rows = arrays.rows.withColumns({"seq": seq, "run_date": lit(day)})
            return rows.drop("file", "position"), listing

        paths = self._contents(folders)
        tables, listings = zip(*run_concurrently(self._spark, read_table, STAGED_SPECS))
        manifest = pa.Table.from_pylist(
            [file for listing in listings for file in listing]
        )
        self.files.part(run_id).write(
            self._spark.createDataFrame(manifest, _FILE_SCHEMA).coalesce(1)
            if manifest
            else empty_table(self._spark, _FILE_SCHEMA)
        )
        return {spec.name: rows for spec, rows in zip(STAGED_SPECS, tables)}


def _parse_markers(markers: DataFrame) -> DataFrame:
    """Parse each marker into its `day` and either `folder` and `completed_at` or `due_folders`."""
    name = (
        "url_decode(replace(substring_index(_metadata.file_path, '/', -1), '+', '%2B'))"
    )
    parsed = markers.selectExpr(
        rf"nullif(regexp_extract({name}, r'(?s)(.+)\.ready\z'), '') AS folder",
        rf"try_cast(regexp_extract({name}, r'\A(\d{{4}}-\d\d-\d\d)\.closed\z') AS date) AS closed",
        "try_cast(string(content) AS timestamp_ntz) AS stated_time",
        "try_cast(string(content) AS bigint) AS stated_number",
        "CAST(modificationTime AS timestamp_ntz) AS written_at",
    )
    return parsed.filter("folder IS NOT NULL OR closed IS NOT NULL").selectExpr(
        "folder",
        "if(closed IS NULL, coalesce(stated_time, written_at), NULL) AS completed_at",
        "if(closed IS NULL, NULL, coalesce(stated_number, 0)) AS due_folders",
        "coalesce(closed, date(completed_at)) AS day",
    )
