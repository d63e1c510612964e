"""Test verdicts, quarantine and constraints using handwritten cases and a row-by-row reference model."""

import json
from decimal import Decimal

import pytest

from ledgerwatch.plans import queries, stages
from ledgerwatch.quality import queries as quality
from ledgerwatch.quality import reports
from ledgerwatch.quality.quarantine import build_batch_quarantine
from ledgerwatch.quality.validation import Options, validate
from ledgerwatch.schema import ALERTS, SPECS_BY_NAME
from tests import brute_force
from tests.support import (
    to_multiset,
    make_df,
    read_state,
    collect_multiset,
    make_staged_tables,
    make_stored_tables,
)

A, B, C, D, E, F, G = (digit * 12 for digit in "1234567")

# Each case is (input row, expected verdict, expected verdict in literal mode).
CUSTOMER_CASES = [
    ((1, A), "CLEAN", "CLEAN"),
    ((1, B), "DUPLICATE", "DUPLICATE"),
    ((2, B), "CLEAN", "CLEAN"),
    ((3, A), "DUPLICATE", "DUPLICATE"),
    ((3, C), "CLEAN", "CLEAN"),
    ((0, D), "MISSING", "MISSING"),
    ((4, "  "), "MISSING", "MISSING"),
    ((5, "12%s45"), "FORMAT", "FORMAT"),
    ((6, f"\t{E}\n"), "CLEAN", "CLEAN"),
    ((7, F), "CLEAN", "CLEAN"),
    ((7, F), "DUPLICATE", "DUPLICATE"),
    ((8, G), "EXISTS", "EXISTS"),
]
DEVICE_CASES = [
    ((10, 1), "CLEAN", "CLEAN"),
    ((11, 5), "ORPHAN", "ORPHAN"),
    ((11, 2), "CLEAN", "CLEAN"),
    ((11, 404), "DUPLICATE", "DUPLICATE"),
    ((12, 8), "ORPHAN", "CLEAN"),
    ((13, 99), "CLEAN", "ORPHAN"),
    ((14, None), "MISSING", "MISSING"),
]
CASES = {"customers": CUSTOMER_CASES, "devices": DEVICE_CASES}


@pytest.fixture(scope="module")
def history(spark):
    return make_stored_tables(spark, customers=[(99, G)])


@pytest.fixture(scope="module")
def batch(spark):
    return make_staged_tables(
        spark, **{name: [case[0] for case in cases] for name, cases in CASES.items()}
    )


@pytest.fixture(scope="module")
def validation(batch, history):
    return validate(batch, history)


@pytest.fixture(scope="module")
def literal(batch, history):
    return validate(batch, history, Options(literal=True))


def test_assigns_first_matching_verdict_to_each_row(validation, literal):
    for result, verdict_index in [(validation, 1), (literal, 2)]:
        assert collect_multiset(
            result.verdicts(), "table_name", "seq", "verdict"
        ) == to_multiset(
            (name, seq, case[verdict_index])
            for name in CASES
            for seq, case in enumerate(CASES[name])
        )


def test_clean_rows_are_trimmed_and_deduplicated_keeping_first(validation):
    clean_rows = collect_multiset(validation.clean()["customers"], "seq", "national_id")

    assert clean_rows == to_multiset([(0, A), (2, B), (4, C), (8, E), (9, F)])


def test_literal_mode_drops_both_copies_of_exact_duplicate(literal):
    assert collect_multiset(literal.clean()["customers"], "seq") == to_multiset(
        [(0,), (2,), (4,), (8,)]
    )


def test_issue_messages_include_field_value_and_table(validation, history):
    messages = [
        row.message for row in reports.build_issue_log(validation, history).collect()
    ]

    assert sorted(messages) == [
        "Duplicate CustomerID: 1",
        "Duplicate CustomerID: 7",
        "Duplicate DeviceID: 11",
        f"Duplicate NationalID: {A}",
        "Foreign key CustomerID not found in DB: Customer",
        "Foreign key CustomerID not found in DB: Customer",
        "Invalid NationalID format: 12%s45",
        "Invalid foreign key CustomerID: 5 not found in Customer",
        "Invalid foreign key CustomerID: 8 not found in Customer",
        "NULL/missing CustomerID in customers",
        "NULL/missing CustomerID in devices",
        "NULL/missing NationalID in customers",
        f"NationalID exists in database table Customer: {G}",
    ]


def test_stored_parent_is_not_reported_as_unresolved_in_literal_mode(literal, history):
    assert collect_multiset(
        reports.find_unresolved_references(literal, history), "missing_id"
    ) == to_multiset([(5,)])


def test_literal_mode_reports_missing_parent_table(spark):
    validation = validate(
        make_staged_tables(spark, transactions=[(1, 2, 3, 4)]),
        options=Options(literal=True),
    )

    message = "Foreign key reference field AccountID not yet loaded when processing FromAccountID"
    assert collect_multiset(
        build_batch_quarantine(validation), "verdict", "message"
    ) == to_multiset([("NO_PARENT", message)])


def test_batch_without_tables_raises_error(spark, tmp_path):
    with pytest.raises(ValueError):
        validate({})
    with pytest.raises(FileNotFoundError):
        queries.validate_batch(spark, str(tmp_path))


def test_validation_rerun_overwrites_output_and_passes_through_unknown_tables(
    spark, history, tmp_path
):
    output_dir = str(tmp_path)
    branches_df = make_df(spark, [("north",)], "name string")
    stages.run_validation(
        make_staged_tables(spark, devices=[(1, 99), (2, 404)]), history, output_dir
    )
    assert stages.quarantine_table(spark, output_dir).read().count() == 1

    corrected_batch = {
        **make_staged_tables(spark, devices=[(2, 99)]),
        "branches": branches_df,
    }
    stages.run_validation(corrected_batch, history, output_dir)

    assert stages.quarantine_table(spark, output_dir).read().count() == 0
    assert collect_multiset(
        stages.read_output(spark, output_dir)["devices"], "device_id"
    ) == to_multiset([(2,)])
    assert collect_multiset(
        spark.read.parquet(f"{output_dir}/clean/branches"), "name"
    ) == to_multiset([("north",)])


def test_quarantine_contains_all_rejected_rows_with_source_values(spark, odd_dir):
    batch = read_state(odd_dir, "staged")
    validated = brute_force.validate_batch(batch, read_state(odd_dir, "stored"))
    source_rows = {(name, row["seq"]): row for name in batch for row in batch[name]}

    quarantine = queries.quarantine_failed_rows(spark, odd_dir).collect()

    assert to_multiset(row[:3] for row in quarantine) == to_multiset(
        (name, row["seq"], row["verdict"])
        for name in batch
        for row in validated[name]
        if row["field"]
    )
    for row in quarantine:
        record = json.loads(row.record_json, parse_float=Decimal)
        for field in SPECS_BY_NAME[row.table_name].fields:
            value = source_rows[row.table_name, row.seq][field.name]
            assert (
                record[field.delivered] == getattr(value, "isoformat", lambda: value)()
            )


def test_approx_key_screen_has_no_false_negatives(spark, odd_dir):
    batch = read_state(odd_dir, "staged")
    history = read_state(odd_dir, "stored")
    staged_ids = [
        row["transaction_id"] for row in batch["transactions"] if row["transaction_id"]
    ]
    existing_ids = {row["transaction_id"] for row in history["transactions"]} & set(
        staged_ids
    )

    screened_rows = quality.approx_existing_key_screen(spark, odd_dir).collect()

    flagged_ids = {row.transaction_id for row in screened_rows if row.maybe_stored}
    assert to_multiset(row[:2] for row in screened_rows) == to_multiset(
        {(txn_id, staged_ids.count(txn_id)) for txn_id in staged_ids}
    )
    assert existing_ids <= flagged_ids and len(flagged_ids - existing_ids) <= 5
