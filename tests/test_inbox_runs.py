"""Tests for daily ingestion of JSON inbox folders. The malformed files are synthetic."""

import json
from collections import defaultdict
from datetime import date, datetime

import pytest
from ledgerwatch.schema import STAGED_SPECS, FieldType
from ledgerwatch.sources.datasets import INBOX_SCHEMA
from ledgerwatch.sources.files import resolve
from ledgerwatch.sources.warehouse import Warehouse
from ledgerwatch.streaming import inbox
from ledgerwatch.streaming.landing import build_arrivals, write_inbox, with_inbox_paths
from ledgerwatch.streaming.queries import stream_inbox_runs
from tests import brute_force
from tests.support import to_multiset, make_df, read_rows, read_state, collect_multiset


def batches_by_day(files):
    """Group typed records by run date and table in ingestion order, with source metadata in `at`."""
    completed_at = defaultdict(lambda: datetime.min)
    batches = {}
    for file in files:
        completed_at[file["folder_id"]] = max(
            completed_at[file["folder_id"]], file["landed_at"]
        )
    sort_keys = {
        f["file_id"]: (completed_at[f["folder_id"]], f["folder_id"], f["file_id"])
        for f in files
    }
    for file in sorted(files, key=lambda file: sort_keys[file["file_id"]]):
        run_date = completed_at[file["folder_id"]].date()
        for spec in (
            spec for spec in STAGED_SPECS if spec.file_name == file["file_name"]
        ):
            rows = batches.setdefault(run_date, defaultdict(list))[spec.name]
            for position, record in enumerate(
                brute_force.parse_json_array(file["content"]) or []
            ):
                source = (
                    file["file_id"],
                    position,
                    file["folder_id"],
                    spec.name,
                    run_date,
                )
                rows.append(
                    {
                        **brute_force.to_staged_row(spec, record),
                        "seq": len(rows),
                        "at": source,
                    }
                )
    return batches


@pytest.mark.parametrize("case", [("spark", "three_days_dir", stream_inbox_runs)])
def test_folders_are_processed_as_one_batch_per_day(three_days_dir, outcomes, case):
    history = read_state(three_days_dir, "stored")
    expected = []
    for batch in batches_by_day(read_rows(three_days_dir, "inbox_files")).values():
        conforming = {
            s.name: [row for row in batch[s.name] if row["fits"]] for s in STAGED_SPECS
        }
        validated = brute_force.validate_batch(conforming, history)
        loaded = brute_force.simulate_daily_run(conforming, history)
        alert_types = brute_force.alert_types_by_transaction(loaded["alerts"])
        for spec in STAGED_SPECS:
            history[spec.name] += loaded[spec.name]
            nonconforming = [
                {**row, "verdict": "UNFIT"}
                for row in batch[spec.name]
                if not row["fits"]
            ]
            for row in validated[spec.name] + nonconforming:
                clean_row = row if row["verdict"] == "CLEAN" else {}
                by_type = {
                    field.kind: clean_row.get(field.name) for field in spec.fields
                }
                values = (
                    clean_row.get(spec.id),
                    by_type.get(FieldType.MONEY),
                    by_type.get(FieldType.TIME),
                )
                alerts = alert_types.get(clean_row.get("transaction_id"))
                expected.append((*row["at"], row["verdict"], *values, alerts))

    assert {"UNFIT", "DUPLICATE", "EXISTS", "ORPHAN", "CLEAN"} <= {
        row[5] for row in expected
    }
    assert to_multiset(outcomes[case].result()[0].to_pylist()) == to_multiset(expected)


def test_file_names_cannot_cause_path_traversal_or_overwrites(spark, tmp_path):
    names = ["devices.json", "devices.json", "../x", "..", "", "part=2"]
    rows = [(n, 7, name, datetime(2025, 3, 3), str(n)) for n, name in enumerate(names)]

    write_inbox(
        build_arrivals(with_inbox_paths(make_df(spark, rows, INBOX_SCHEMA))),
        str(tmp_path),
    )

    assert sorted(path.name for path in tmp_path.iterdir()) == ["7", "markers"]
    written = [
        path.read_text() for path in (tmp_path / "7").rglob("*") if path.is_file()
    ]
    assert sorted(written) == list("012345")
    assert (tmp_path / "7" / "part=2" / "devices.json").read_text() == "1"


def test_folder_listing_is_batched_and_preserves_order(spark, tmp_path, monkeypatch):
    def resolve_spy(session, path):
        resolved_paths.append(path)
        return resolve(session, path)

    folder, resolved_paths = tmp_path / "in [box]", []
    names = [*map(str, range(300)), "a b", "a,b", "{c}*"]
    relative_paths = ["devices.json", "part=2/devices.json", "part=10/devices.json"]
    expected = [
        f"{name}/{file}"
        for name in [*names[-3:], "9", "10", "299"]
        for file in relative_paths
    ]
    for name in [*expected, "unmarked/devices.json"]:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("[]")
    schema = "folder string, completed_at timestamp_ntz, due_folders bigint, day date"
    markers = [
        (name, datetime(2025, 3, 3, 8), None, date(2025, 3, 3)) for name in names
    ]
    monkeypatch.setattr(inbox.files, "resolve", resolve_spy)
    monkeypatch.setattr(inbox, "run_daily", lambda *args, **kwargs: None)
    runner = inbox.InboxRunner(str(folder), Warehouse(spark, f"{tmp_path}/warehouse"))

    runner.take(
        make_df(spark, [*markers, (None, None, len(names), date(2025, 3, 3))], schema),
        0,
    )

    assert collect_multiset(runner.files.read(), "file_number", "path") == to_multiset(
        enumerate(expected)
    )
    assert sum("*.json" in path for path in resolved_paths) <= 8
