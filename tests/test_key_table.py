"""Tests that the warehouse looks up facts for a batch without shuffling stored data."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest

from ledgerwatch.plans.sql import BATCH_KEY_FACTS
from ledgerwatch.schema import DEVICES, TRANSACTIONS
from ledgerwatch.session import clone_session
from ledgerwatch.sources import key_table
from ledgerwatch.sources.datasets import read_dataset
from ledgerwatch.sources.facts import LookupKeys
from ledgerwatch.sources.scratch import snapshot
from ledgerwatch.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    get_physical_plan,
    count_parquet_rows,
    collect_multiset,
    run_sql,
    make_staged_tables,
    make_stored_tables,
)

NOON = datetime(2025, 3, 3, 12)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "the bank's [own] 100%")


def transactions(spark, start, stop):
    exprs = ["id", "id % 1000", "1L", "1L", "''", "1", f"TIMESTAMP_NTZ '{NOON}'"]
    return spark.range(start, stop).selectExpr(*exprs).toDF(*TRANSACTIONS.columns)


def lookup_device_ids(warehouse, **read_options):
    lookup_keys = LookupKeys.by(
        make_staged_tables(warehouse.spark, devices=[(n,) for n in range(1, 9)])
    )
    return sorted(
        device_id
        for (device_id,) in collect_multiset(
            warehouse.read(**read_options).find(lookup_keys), "id"
        ).elements()
    )


def test_find_returns_exactly_the_facts_for_batch_keys(indexed, odd_dir, path):
    batch, history = read_dataset(indexed, odd_dir)
    expected = run_sql(odd_dir, BATCH_KEY_FACTS).to_pylist()

    facts_df = Warehouse.from_history(history, path).read().find(LookupKeys.by(batch))

    non_customer_df = facts_df.filter("kind NOT IN ('customers', 'national_ids')")
    assert collect_multiset(non_customer_df) == to_multiset(
        row for row in expected if row["kind"] != "customers"
    )
    customer_by_national_id = {
        row["national_id"]: row["id"] for row in expected if row["kind"] == "customers"
    }
    customer_ids = {
        row.id or customer_by_national_id[row.national_id]
        for row in facts_df.exceptAll(non_customer_df).collect()
    }
    assert customer_ids == set(customer_by_national_id.values())


@pytest.mark.parametrize(
    "hashed_keys, join", [(10**6, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_non_broadcast_lookup_shuffles_only_batch_keys(
    indexed, path, monkeypatch, hashed_keys, join
):
    def record_plan_and_snapshot(df):
        df.collect()
        plans.append(get_physical_plan(df).split("Initial Plan")[0])
        return snapshot(df)

    threshold_names = [
        "autoBroadcastJoinThreshold",
        "adaptive.maxShuffledHashJoinLocalMapThreshold",
    ]
    session = clone_session(
        indexed, {f"spark.sql.{name}": "0" for name in threshold_names}
    )
    plans = []
    warehouse = Warehouse.from_history(
        {"transactions": transactions(session, 0, 50_000)}, path
    )
    warehouse.append(TRANSACTIONS, transactions(session, 50_000, 51_000), "monday")
    lookup_keys = LookupKeys.by({"transactions": transactions(session, 41_000, 90_000)})
    monkeypatch.setattr(key_table, "snapshot", record_plan_and_snapshot)
    monkeypatch.setattr(key_table, "_HASHED_KEYS", hashed_keys)

    facts_df = warehouse.read().find(lookup_keys)

    assert len(warehouse.keys().segments()[0]) == 2
    assert facts_df.filter("kind = 'transactions'").count() == 10_000
    assert collect_multiset(
        facts_df.filter("id = 7"), "txn_date", "stored_spend"
    ) == to_multiset([(date(2025, 3, 3), 50), (date(2025, 3, 3), 1)])
    stored_side, batch_side = plans[0].split("Bucketed: true")
    assert join in stored_side and "Exchange" not in stored_side
    assert batch_side.count("Exchange") == 1 and re.search(
        r"PushedFilters: \[Or", batch_side
    )


def test_segment_count_is_bounded_and_bucket_count_grows_with_data(indexed, path):
    warehouse = Warehouse(
        clone_session(indexed, {key_table.BUCKET_BYTES_SETTING: "5000"}), path
    )
    segment_states = []
    for run_index in range(5):
        df = transactions(warehouse.spark, 1000 * run_index, 1000 * run_index + 1000)
        warehouse.append(TRANSACTIONS, df, str(run_index))
        segment_states.append(warehouse.keys().segments())

    assert all(
        len(segments) <= 2 and not unindexed_parts
        for segments, unindexed_parts in segment_states
    )
    assert segment_states[0][0][0].buckets < segment_states[-1][0][-1].buckets
    for file in warehouse.unused_files():
        Path(file).write_text("made unreadable for the test")
    lookup_keys = LookupKeys.by(
        {"transactions": transactions(warehouse.spark, 1, 9000)}
    )
    assert (
        warehouse.read().find(lookup_keys).filter("kind = 'transactions'").count()
        == 4999
    )


def test_large_segments_are_compacted_only_when_eight_accumulate(
    indexed, path, monkeypatch
):
    def append_run(run_index):
        warehouse.append(
            DEVICES,
            make_stored_tables(indexed, devices=[(1,)])["devices"],
            str(run_index),
        )

    monkeypatch.setattr(
        key_table.KeyTable, "_size_of", lambda self, parts: len(parts) * (32 << 20)
    )
    warehouse = Warehouse(indexed, path)
    for run_index in range(7):
        append_run(run_index)
    assert (
        count_parquet_rows(warehouse.keys().path) == 7
        and lookup_device_ids(warehouse) == [1] * 7
    )

    append_run(7)

    (merged_segment,), unindexed_parts = warehouse.keys().segments()
    assert (len(merged_segment.parts), merged_segment.buckets, unindexed_parts) == (
        8,
        8,
        [],
    )
    assert lookup_device_ids(warehouse) == [1] * 8


def test_lookups_reflect_current_tables_when_key_table_is_stale(
    indexed, path, monkeypatch
):
    def make_devices(*ids):
        return make_stored_tables(indexed, devices=zip(ids))["devices"]

    warehouse = Warehouse.from_history({"devices": make_devices(1)}, path)
    warehouse.append(DEVICES, make_devices(2), "monday")
    assert lookup_device_ids(warehouse, without_run="monday") == [1]

    monkeypatch.setattr(key_table.KeyTable, "keep_up", lambda self: None)
    warehouse.append(DEVICES, make_devices(3), "tuesday")
    assert lookup_device_ids(warehouse) == [1, 2, 3]
    warehouse.append(DEVICES, make_devices(4, 5), "monday")
    warehouse.withdraw("tuesday")
    assert lookup_device_ids(warehouse) == [1, 4, 5]
    assert collect_multiset(
        warehouse.tallies(), "row_count", "highest_id"
    ) == to_multiset([(1, 1), (2, 5)])
