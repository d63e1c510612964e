"""Tests that reading JSON arrays by byte range matches a whole-file read. Malformed files are synthetic."""

import json
from collections import defaultdict
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.schema import DEVICES
from ledgerwatch.session import clone_session
from ledgerwatch.sources import json_arrays
from ledgerwatch.sources.json_arrays import RANGE_BYTES_SETTING, read_json_arrays
from ledgerwatch.sources.json_objects import StrictJsonReader
from ledgerwatch.sources.json_ranges import items, compute_range_starts, summarise
from tests.support import to_multiset, collect_multiset
from tests.test_json import RECORD_COUNTS

SPECIAL_CHAR_TEXT = st.text('{}[]",:\\ é𝄞', max_size=6)
JSON_VALUES = st.recursive(
    SPECIAL_CHAR_TEXT | st.integers(0, 9),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(SPECIAL_CHAR_TEXT, children, max_size=3),
    max_leaves=6,
)


def session_with_range_bytes(spark, range_bytes):
    return clone_session(spark, {RANGE_BYTES_SETTING: str(range_bytes)})


def read_in_random_ranges(content, rng):
    """Parse an array locally with random range and chunk boundaries. Return None if it is malformed."""
    split_offsets = [
        offset
        for offset, byte in enumerate(content)
        if offset and byte == ord("}") and rng.random() < 0.7
    ]
    ranges = [[]]
    for start, stop in pairwise([0, *split_offsets, len(content)]):
        ranges += [[]] if ranges[-1] and rng.random() < 0.6 else []
        ranges[-1].append(content[start:stop])
    starts = compute_range_starts(list(map(summarise, ranges)), len(content))
    element_bytes = defaultdict(bytes)
    if starts is None:
        return None
    for chunks, start in zip(ranges, starts):
        for position, fragment, _ in items(chunks, start, len(content)):
            element_bytes[position] += fragment
    count = len(element_bytes) - 1
    objects = [
        StrictJsonReader().element(element_bytes[position], position == 0)
        for position in range(count)
    ]
    return (
        objects
        if all(objects) and StrictJsonReader().is_end(element_bytes[count], count == 0)
        else None
    )


@given(
    st.lists(st.dictionaries(SPECIAL_CHAR_TEXT, JSON_VALUES, max_size=3), max_size=5),
    SPECIAL_CHAR_TEXT,
    st.randoms(),
)
@settings(max_examples=400, deadline=None)
def test_random_splits_match_whole_file_read_for_valid_and_corrupt_arrays(
    array, noise, rng
):
    valid_json = json.dumps(array, ensure_ascii=False, indent=rng.choice([None, 1]))
    offset = rng.randrange(len(valid_json))

    for text in (
        valid_json,
        valid_json[:offset] + noise[:2] + valid_json[offset + len(noise) % 3 :],
    ):
        assert read_in_random_ranges(text.encode(), rng) == StrictJsonReader().array(
            text
        )


@pytest.mark.parametrize("range_bytes", [7, 1 << 20])
def test_parse_results_are_independent_of_range_size(spark, tmp_path, range_bytes):
    expected_counts = {text.encode(): count for text, count in RECORD_COUNTS.items()}
    expected_counts |= dict.fromkeys(
        [b'[{"a": "\xff"}]', b'[{"a": 1}, {}]}', b'\xef\xbb\xbf[{"a": 1}]']
    )
    expected_counts[rb'[{"a": "}\\", "}\"}": {"}": "]}"}}, {"b": "},{"}]'] = 2
    input_dir = tmp_path / "odd [name] 100% é"
    input_dir.mkdir()
    for file_index, content in enumerate(expected_counts):
        (input_dir / f"{file_index}.json").write_bytes(content)

    file_names = [f"{file_index}.json" for file_index in range(len(expected_counts))]
    arrays = read_json_arrays(
        session_with_range_bytes(spark, range_bytes), str(input_dir), file_names
    )

    assert dict(zip(expected_counts, arrays.record_counts)) == expected_counts
    assert collect_multiset(arrays.rows) == to_multiset(
        (file_index, position, text)
        for file_index, content in enumerate(expected_counts)
        if expected_counts[content]
        for position, (text, _) in enumerate(StrictJsonReader().array(content.decode()))
    )


def test_large_array_is_parsed_by_multiple_tasks(spark, tmp_path):
    long_values = {7: 'a } in a "long" text ' * 9000, 8: "x" * 200_000}
    devices = [
        {"DeviceID": n, "DeviceInfo": long_values.get(n, "}"), "x": [{}]}
        for n in range(6000)
    ]
    (tmp_path / "devices.json").write_text(json.dumps(devices, indent=1))

    devices_df = read_json_arrays(
        session_with_range_bytes(spark, 64_000),
        str(tmp_path),
        ["devices.json"],
        DEVICES,
    ).rows

    assert len(devices_df.inputFiles()) >= 10
    assert collect_multiset(
        devices_df, "position", "device_id", "device_info"
    ) == to_multiset((n, n, device["DeviceInfo"]) for n, device in enumerate(devices))


def test_rejects_files_with_oversized_objects(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(json_arrays, "MAX_OBJECT_BYTES", 3000)
    contents = {
        "nested": [{"a": [{}] * 1500}],
        "flat": [{"a": "x" * 5000}],
        "sound": [{}] * 1500,
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(json.dumps(content))

    arrays = read_json_arrays(
        session_with_range_bytes(spark, 2000), str(tmp_path), list(contents)
    )

    assert arrays.record_counts == [None, None, 1500]
