"""Tests for reading and writing JSON batches. The malformed files are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from ledgerwatch.quality.validation import Options, validate
from ledgerwatch.schema import ACCOUNTS, CUSTOMERS, STAGED_SPECS, DEVICES, TRANSACTIONS
from ledgerwatch.sources import json_files, json_rows
from ledgerwatch.sources.datasets import read_staged, fill_missing_tables
from tests.support import to_multiset, make_df, collect_multiset, make_staged_tables

RECORD_COUNTS = {
    "[]": 0,
    ' \n[{}, {"a": [1, {"b": "]"}]}]\r\n': 2,
    '[{"a": 1, "a": 2}]': 1,
    **dict.fromkeys(["", " ", "null", '""', "{}", '[{"a": 1}', '[{"a": "x'], None),
    **dict.fromkeys(["[1]", "[null]", '[{}, ""]', "[{}, []]", "[[{}]]", "[{},]"], None),
    **dict.fromkeys(
        ["[{}] x", "[{}][{}]", "[{}]]", "[]}", "[], []", '[], "a": []'], None
    ),
    **dict.fromkeys(['[]], "a": [[]', '[], [{"_seal": 0}]]}', "\ufeff[]"], None),
    **dict.fromkeys(
        ["[{'a': 1}]", '[{"a": NaN}]', '[{"a": 01}]', '[{"a": "\t"}]'], None
    ),
}

# Raw JSON literals mapped to their expected parsed values. None marks a failed conversion.
CONVERSIONS = {
    (TRANSACTIONS, "device_id"): {
        "-7": -7,
        '"\\u3000007\\n"': 7,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            ["9223372036854775808", '"9223372036854775808"', "7.0", "7e0"], None
        ),
        **dict.fromkeys(['"-7"', '"７"', '""', '"7.0"', "true", "[7]"], None),
    },
    (TRANSACTIONS, "amount"): {
        "-1.005": Decimal("-1.01"),
        '" 2.675 "': Decimal("2.68"),
        "1.5e3": 1500,
        **dict.fromkeys(["1e-9", "1e-999999999", "0.004" + "9" * 60], 0),
        **dict.fromkeys(["0e99", "-0.00E+999999999999"], 0),
        **dict.fromkeys(
            ["0.01e99", "1e999999999", "1" * 1200, '{"v": 1, "v": 2}'], None
        ),
        "9999999999999.994": Decimal("9999999999999.99"),
        **dict.fromkeys(
            ["9999999999999.995", "1e999", '"1e3"', '"1,000"', '"NaN"', "false"], None
        ),
    },
    (TRANSACTIONS, "ts"): {
        '"2025-03-09T02:30:00"': datetime(2025, 3, 9, 2, 30),
        '"2024-02-29 23:59:59.25"': datetime(2024, 2, 29, 23, 59, 59, 250_000),
        **dict.fromkeys(
            ['"2025-02-29T00:00:00"', '"2025-03-09T24:00:00"', '"2025-03-09"'], None
        ),
        **dict.fromkeys(
            ['"2025-03-09T01:00:00Z"', '"2025-03-09T01:00:00.1234567"', "1"], None
        ),
    },
    (TRANSACTIONS, "txn_type"): {'" a\\"é "': ' a"é ', '""': "", "5": None, "{}": None},
    (DEVICES, "is_verified"): {"false": False, '"true"': None, "1": None},
    (CUSTOMERS, "national_id"): {
        '" 01"': " 01",
        "12": "12",
        "1" * 25: "1" * 25,
        "12.0": None,
    },
}


def read_field(spark, spec, name, raw_values, **options):
    content = (
        "["
        + ",".join(f'{{"{spec.field(name).delivered}": {text}}}' for text in raw_values)
        + "]"
    )
    file_df = make_df(
        spark, [(spec.file_name, content)], "file_name string, content string"
    )
    parsed_df = json_rows.parse_files(file_df, spec, **options).orderBy("position")
    return [tuple(row) for row in parsed_df.select(name, "unfit_fields").collect()]


def test_file_must_contain_single_well_formed_array_of_objects(spark):
    files_df = make_df(spark, zip(RECORD_COUNTS), "content string")

    assert dict(json_rows.with_record_count(files_df).collect()) == RECORD_COUNTS


@pytest.mark.parametrize(
    "spec, name", CONVERSIONS, ids=[name for _, name in CONVERSIONS]
)
def test_values_are_converted_or_flagged_as_invalid(spark, spec, name):
    cases = CONVERSIONS[spec, name]

    actual = read_field(spark, spec, name, ["null", *cases])

    assert actual == [
        (None, []),
        *[(v, [name] if v is None else []) for v in cases.values()],
    ]


def test_any_value_can_be_read_as_raw_text(spark):
    raw_values = ["1.50", "-0", "1E2", "true", "[1,2]", "[ 1 ]", '{"a": 1.0, "a": "]"}']

    actual = read_field(spark, ACCOUNTS, "currency", raw_values, text_as_written=True)

    assert actual == [(text, []) for text in raw_values]


def test_batch_round_trips_through_json(spark, odd_dir, tmp_path):
    batch = read_staged(spark, odd_dir)

    json_files.write_json_batch(batch, str(tmp_path))
    reloaded = json_files.read_json_batch(spark, str(tmp_path))

    for spec in STAGED_SPECS:
        columns = ["seq", *spec.columns]
        assert collect_multiset(reloaded[spec.name], *columns) == collect_multiset(
            batch[spec.name], *columns
        )


def test_written_json_uses_source_field_names_numeric_values_and_iso_timestamps(
    spark, tmp_path
):
    row = (
        1,
        2,
        None,
        4,
        "",
        Decimal("9999999999999.99"),
        datetime(2025, 3, 9, 2, 30, 0, 500),
    )

    json_files.write_json_batch(
        make_staged_tables(spark, transactions=[row]), str(tmp_path)
    )

    text = "".join(part.read_text() for part in tmp_path.rglob("part-*.json"))
    names = ["seq", *[field.delivered for field in TRANSACTIONS.fields]]
    values = [0, *row[:-1], "2025-03-09T02:30:00.000500"]
    assert json.loads(text, parse_float=Decimal) == dict(zip(names, values))


def test_export_overwrites_previous_output_even_when_empty(spark, tmp_path):
    folder = str(tmp_path)
    json_files.write_json_batch(
        make_staged_tables(spark, devices=[(1, 1)], accounts=[(1, 1)]), folder
    )

    second_batch = make_staged_tables(
        spark, devices=[(2, 1)], accounts=[], customers=[]
    )
    json_files.write_json_batch(second_batch, folder, skip_empty=True)

    actual = json_files.read_json_batch(spark, folder)
    assert collect_multiset(actual["devices"], "device_id") == to_multiset([(2,)])
    assert actual["accounts"].count() == 0 and "customers" not in actual


def test_json_array_files_are_read_and_left_in_place(spark, tmp_path, caplog):
    contents = {
        "devices.json": '[{"DeviceID": 7, "deviceid": 8}, {"DeviceID": "5"}]',
        "accounts.json": '[{"AccountID": 1}, {"Accou',
        "branches.json": '[{"Desks": 3}]',
        "risk_alerts.json": '[{"CustomerID": 1, "alert_type": "UNVERIFIED_DEVICE"}]',
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)

    batch = json_files.read_json_batch(spark, str(tmp_path))

    assert collect_multiset(batch["devices"], "seq", "device_id") == to_multiset(
        [(0, 7), (1, 5)]
    )
    assert collect_multiset(batch["branches"]) == to_multiset([(0, '{"Desks": 3}')])
    assert batch["alerts"].first().alert_type == "UNVERIFIED_DEVICE"
    assert batch["accounts"].count() == 0 and "accounts.json" in caplog.text
    assert fill_missing_tables(batch)["customers"].count() == 0
    assert {path.name for path in tmp_path.iterdir()} == set(contents)


def test_json_lines_require_well_formed_objects_with_seq(spark, tmp_path):
    jsonl_path = tmp_path / "devices.jsonl"
    jsonl_path.write_text('{"seq": 9, "DeviceID": 1}\n\n{"DeviceID": 2, "seq": 4}\n')
    devices_df = json_files.read_json_batch(spark, str(tmp_path))["devices"]
    assert collect_multiset(devices_df, "seq", "device_id") == to_multiset(
        [(9, 1), (4, 2)]
    )

    for invalid_line in ['{"DeviceID": 1}', '{"seq": 1, "DeviceID": 1, "Custom']:
        jsonl_path.write_text(invalid_line)
        with pytest.raises(Exception, match="not a JSON object with a seq"):
            json_files.read_json_batch(spark, str(tmp_path))


def test_raw_json_stays_aligned_with_rows_when_unknown_field_has_duplicate_key(spark):
    content = '[{"DeviceID": 1, "x": [{"y": {"k": 1, "k": 2}}]}, {"DeviceID": 2}]'
    file_df = make_df(
        spark, [("devices.json", content)], "file_name string, content string"
    )

    rows = json_rows.parse_files(file_df, DEVICES, as_staged=True).collect()

    assert [json.loads(row.record_json)["DeviceID"] for row in rows] == [1, 2]


def test_failed_conversion_rejects_row_when_limits_are_checked(spark, tmp_path):
    (tmp_path / "accounts.json").write_text(
        '[{"AccountID": 1, "CustomerID": 1, "Balance": 1e15}]'
    )
    batch = json_files.read_json_batch(spark, str(tmp_path))

    verdicts_df = validate(batch, options=Options(check_limits=True)).verdicts()

    assert collect_multiset(verdicts_df) == to_multiset(
        [("accounts", 0, "LIMIT", "balance")]
    )
