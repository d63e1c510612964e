"""Tests comparing multi-folder inbox jobs with a per-folder reference implementation."""

import json
from collections import defaultdict
from pathlib import Path

import pytest

from ledgerwatch.plans import inbox, queries
from ledgerwatch.schema import STAGED_SPECS, SPECS_BY_NAME
from ledgerwatch.sources.datasets import read_inbox, read_stored
from ledgerwatch.sources.scratch import new_scratch_path, temporary_scratch
from ledgerwatch.sources.warehouse import Warehouse
from ledgerwatch.streaming.queries import stream_inbox_files
from tests.brute_force import (
    matches_spec,
    parse_folder_batches,
    validate_batch,
    parse_json_array,
    column_values,
)
from tests.support import (
    to_multiset,
    read_rows,
    read_state,
    collect_multiset,
    write_dataset,
)


@pytest.fixture(params=["odd_dir", "larger_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def files(folder):
    return read_rows(folder, "inbox_files")


def test_file_statuses(spark, folder, files):
    expected = {
        (f["folder_id"], spec.name): ("MISSING", 0)
        for f in files
        for spec in STAGED_SPECS
    }
    for file in files:
        if file["file_name"].endswith(".json"):
            records = parse_json_array(file["content"])
            status = ("UNREADABLE", 0) if records is None else ("READ", len(records))
            expected[file["folder_id"], file["file_name"][:-5]] = status

    actual_df = queries.read_inbox_files(spark, folder)

    assert collect_multiset(actual_df) == to_multiset(
        key + status for key, status in expected.items()
    )


def test_typed_transactions(spark, folder, files):
    batches = parse_folder_batches(files)

    assert collect_multiset(
        queries.read_inbox_transactions(spark, folder)
    ) == to_multiset(
        (folder_id, *row.values())
        for folder_id in batches
        for row in batches[folder_id]["transactions"]
    )


def test_stream_ingests_each_file_exactly_once(spark, odd_dir):
    expected = []
    for file in read_rows(odd_dir, "inbox_files"):
        if file["file_name"] in [spec.file_name for spec in STAGED_SPECS]:
            records = parse_json_array(file["content"])
            status = (
                ("UNREADABLE", 0) if records is None else ("INGESTED", len(records))
            )
            expected.append(
                (file["file_id"], file["folder_id"], file["file_name"][:-5], *status)
            )

    assert collect_multiset(stream_inbox_files(spark, odd_dir)) == to_multiset(expected)


def test_each_folder_is_validated_as_separate_batch(spark, folder, files, tmp_path):
    history = read_state(folder, "stored")
    expected = [
        (name, folder_id, row["seq"], row["verdict"], row["field"])
        for folder_id, batch in parse_folder_batches(files).items()
        for name, rows in validate_batch(batch, history).items()
        for row in rows
    ]
    contents = {
        (file["folder_id"], file["file_name"]): file["content"] for file in files
    }

    validation = inbox.validate_folders(
        read_inbox(spark, folder), read_stored(spark, folder), str(tmp_path)
    )

    assert collect_multiset(validation.verdicts()) == to_multiset(expected)
    quarantined_rows = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    clean_count = sum(
        spark.read.parquet(str(table)).count() for table in tmp_path.glob("clean/*")
    )
    assert (
        len(quarantined_rows)
        == sum(row[3] != "CLEAN" for row in expected)
        == len(expected) - clean_count
    )
    for row in quarantined_rows:
        source_records = json.loads(contents[row.folder_id, f"{row.table_name}.json"])
        assert json.loads(row.record_json) == source_records[row.seq]
    assert spark.read.parquet(f"{tmp_path}/unreadable").count() > 0


def violates_constraint(spec, batch, history, seen_keys):
    rows, has_violation = batch[spec.name], False
    for field in spec.unique_keys:
        seen_values = seen_keys[spec.name, field.name]
        seen_values.update([None], column_values(history[spec.name], field.name))
        for value in column_values(rows, field.name):
            has_violation |= value in seen_values
            seen_values.add(value)
    for field in spec.references:
        parent_ids = column_values(
            batch[field.parent] + history[field.parent], SPECS_BY_NAME[field.parent].id
        )
        has_violation |= not {None, *parent_ids}.issuperset(
            column_values(rows, field.name)
        )
    return has_violation or any(
        row["bad_values"] or not matches_spec(spec, row) for row in rows
    )


def test_failed_table_loads_no_rows_and_skips_rest_of_folder(
    spark, folder, files, tmp_path
):
    history = read_state(folder, "stored")
    seen_keys = defaultdict(set)
    expected, loaded = [], defaultdict(list)
    for folder_id, batch in parse_folder_batches(files, text_as_written=True).items():
        status = "LOADED"
        for spec in STAGED_SPECS:
            has_violation = violates_constraint(spec, batch, history, seen_keys)
            status = (
                "SKIPPED"
                if status != "LOADED"
                else "FAILED" if has_violation else "LOADED"
            )
            rows = batch[spec.name] if status == "LOADED" else []
            expected.append((folder_id, spec.name, status, len(rows)))
            loaded[spec.name] += rows
    warehouse = Warehouse.from_history(read_stored(spark, folder), str(tmp_path))

    outcomes_df = inbox.load_folders(read_inbox(spark, folder), warehouse, "inbox")

    assert collect_multiset(outcomes_df) == to_multiset(expected)
    for spec in STAGED_SPECS:
        rows = history[spec.name] + loaded[spec.name]
        assert loaded[spec.name]
        assert collect_multiset(
            warehouse.read()[spec.name], *spec.columns
        ) == to_multiset([row[column] for column in spec.columns] for row in rows)


def test_malformed_value_affects_only_its_own_record(spark, tmp_path):
    # Synthetic records with a duplicate key in a nested object, and formatting that parsers normalise.
    raw_records = [
        '{"TransactionID":2,"Amount":{"v":1,"v":2}}',
        '{"TransactionID":6, "Amount":1.50,"Memo":"keep me"}',
    ]
    account_json = '{"AccountID": 1, "CustomerID": 1, "Balance": "plenty"}'
    files = [
        (1, 1, "transactions.json", None, f"[{','.join(raw_records)}]"),
        (2, 2, "accounts.json", None, '[{"AccountID": 2, "Currency": [ 1 ]}]'),
        (3, 3, "accounts.json", None, f"[{account_json}]"),
    ]
    folder = write_dataset(
        tmp_path, {"inbox_files": files, "stored_customers": [(1, "a")]}
    )

    typed_df = queries.read_inbox_transactions(spark, folder)
    assert collect_multiset(typed_df, "amount", "bad_values") == to_multiset(
        [(None, 1), (1.5, 0)]
    )
    assert collect_multiset(
        stream_inbox_files(spark, folder), "staged_rows"
    ) == to_multiset([(2,), (1,), (1,)])

    loads_df = queries.load_inbox_folders(spark, folder)
    assert loads_df.columns == ["folder_id", "table_name", "status", "loaded_rows"]
    assert collect_multiset(
        loads_df.filter("status = 'FAILED'"), "folder_id"
    ) == to_multiset([(1,), (2,), (3,)])

    with temporary_scratch(spark):
        verdicts_df = queries.validate_inbox_folders(spark, folder)
        (output_dir,) = Path(new_scratch_path(spark, "any")).parent.glob("folders-*")
        assert verdicts_df.columns == [
            "folder_id",
            "table_name",
            "position",
            "verdict",
            "field",
        ]
        assert verdicts_df.count() == 4
        rejected_df = spark.read.parquet(f"{output_dir}/quarantine").filter(
            "folder_id = 1"
        )
        assert collect_multiset(rejected_df, "record_json") == to_multiset(
            zip(raw_records)
        )
        clean_row = spark.read.parquet(f"{output_dir}/clean/accounts").first()
        assert (clean_row.unfit_fields, clean_row.record_json) == (
            ["balance"],
            account_json,
        )
