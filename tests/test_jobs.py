"""Tests for the output and idempotency of jobs that write to the warehouse."""

from datetime import datetime
from decimal import Decimal

import pytest

from ledgerwatch.plans import handover, queries, stages, upkeep
from ledgerwatch.quality.quarantine import quarantine_to_batch, build_batch_quarantine
from ledgerwatch.quality.relevance import RelevantHistory
from ledgerwatch.quality.validation import validate
from ledgerwatch.sources import json_files
from ledgerwatch.sources.datasets import read_dataset, read_stored
from ledgerwatch.sources.json_files import read_json_batch, write_json_batch
from ledgerwatch.sources.scratch import snapshot
from ledgerwatch.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    get_physical_plan,
    collect_multiset,
    make_staged_tables,
    make_stored_tables,
)


class AlwaysPrefiltered(RelevantHistory):
    def _is_large(self, stored_df):
        return True


def test_quarantined_orphan_passes_validation_once_parent_exists(spark):
    device = (1, 7, " Phone", None, True, datetime(2025, 3, 9, 2, 30, 0, 10))
    quarantine_df = build_batch_quarantine(
        validate(make_staged_tables(spark, devices=[(2, 404), device]))
    )

    retry_batch = {"devices": quarantine_to_batch(quarantine_df)["devices"]}
    clean_batch = validate(
        retry_batch, make_stored_tables(spark, customers=[(7,)])
    ).clean()

    assert collect_multiset(clean_batch["devices"]) == to_multiset([(1, *device)])


def test_history_is_prefiltered_without_shuffle_as_warehouse_grows(spark):
    noon = datetime(2025, 3, 3, 12)
    batch = make_staged_tables(
        spark, transactions=[(n, n, n, n, None, None, noon) for n in range(1, 51)]
    )
    prefilter = RelevantHistory(batch)

    for size in (10_000, 100_000):
        columns = [
            "id AS transaction_id",
            "id AS from_account_id",
            f"TIMESTAMP_NTZ '{noon}' AS ts",
        ]
        history = {"transactions": spark.range(size).selectExpr(*columns)}
        for filtered in (
            prefilter.for_validation(history),
            prefilter.for_audit(history),
        ):
            assert filtered["transactions"].count() == 50
            assert "Exchange hashpartitioning" not in get_physical_plan(
                filtered["transactions"]
            )


def test_load_reports_all_constraint_violations_and_writes_nothing(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    stages.run_load(
        make_staged_tables(spark, customers=[(1, "a ")]), warehouse, "first"
    )
    monkeypatch.setattr(stages, "RelevantHistory", AlwaysPrefiltered)
    batch = make_staged_tables(
        spark,
        customers=[(2, "a "), (3, "b", "x" * 101)],
        accounts=[(1, 1), (1, 3), (2, 404), (3, None, None, Decimal(10**13))],
        alerts=[(None, 1, None, None)],
    )

    with pytest.raises(stages.ConstraintViolation) as exc_info:
        stages.run_load(batch, warehouse, "second")

    assert str(exc_info.value).split("; ") == [
        "1 rows break KEY on accounts.account_id",
        "1 rows break KEY on customers.national_id",
        "1 rows break NOT_NULL on alerts.alert_type",
        "1 rows break REFERENCE on accounts.customer_id",
        "1 rows break SIZE on accounts.balance",
        "1 rows break SIZE on customers.name",
    ]
    assert warehouse.appended_by("second") == {}


def test_load_fails_on_json_type_mismatch(spark, tmp_path):
    (tmp_path / "accounts.json").write_text('[{"AccountID": 1, "Balance": "plenty"}]')
    batch = read_json_batch(spark, str(tmp_path))

    with pytest.raises(stages.ConstraintViolation, match="TYPE on accounts.balance"):
        stages.run_load(batch, Warehouse(spark, f"{tmp_path}/warehouse"), "first")


def test_empty_or_repeated_load_is_noop(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    batch = make_staged_tables(spark, customers=[(1, "a")], transactions=[])

    assert stages.run_load({}, warehouse, "nothing") == {}
    assert stages.run_load(batch, warehouse, "once") == {
        "customers": 1,
        "transactions": 0,
    }
    assert stages.run_load(batch, warehouse, "once") == {}
    assert collect_multiset(warehouse.origins()) == to_multiset([("customers", "once")])


def test_history_cannot_be_overwritten_after_run_is_loaded(spark, tmp_path):
    history = {
        "customers": make_stored_tables(spark, customers=[(1, "a")])["customers"]
    }
    warehouse = Warehouse.from_history(history, str(tmp_path))
    stages.append_in_dependency_order(
        make_staged_tables(spark, customers=[(2, "b")]), warehouse, "monday"
    )

    with pytest.raises(FileExistsError):
        Warehouse.from_history(history, str(tmp_path))


def test_transaction_merge_is_idempotent(spark, odd_dir, tmp_path):
    batch, history = read_dataset(spark, odd_dir)
    table = upkeep.DatePartitionedTransactions(spark, str(tmp_path))
    table.start_from(history["transactions"])

    assert table.merge(batch["transactions"]) > 0
    assert table.merge(batch["transactions"]) == 0
    assert set(collect_multiset(table.read(), "transaction_id").values()) == {1}
    assert len(list(tmp_path.rglob("txn_date=2025-03-01"))) == 2


def test_device_merge_is_idempotent(spark, odd_dir, tmp_path):
    batch, history = read_dataset(spark, odd_dir)
    table = upkeep.CurrentDevices(spark, str(tmp_path))
    table.start_from(history["devices"])
    table.merge(batch["devices"])
    merged = table.read().collect()

    table.merge(batch["devices"])

    assert collect_multiset(table.read()) == to_multiset(
        (*row[:-1], "UNCHANGED") for row in merged
    )


def test_backfill_preserves_existing_alerts_and_is_idempotent(spark, odd_dir, tmp_path):
    history = read_stored(spark, odd_dir)
    warehouse = Warehouse.from_history(history, str(tmp_path))

    first_run_df = upkeep.backfill_alerts(warehouse.read(), warehouse).drop("seq")
    second_run_df = upkeep.backfill_alerts(warehouse.read(), warehouse)

    alerts_df = warehouse.read()["alerts"]
    assert first_run_df.count() > 0 and second_run_df.count() == 0
    assert collect_multiset(alerts_df) == collect_multiset(
        history["alerts"]
    ) + collect_multiset(first_run_df)
    assert set(collect_multiset(alerts_df, "alert_id").values()) == {1}


def test_dashboard_refresh_overwrites_all_previous_metrics(spark, tmp_path):
    stages.refresh_dashboard(
        make_stored_tables(spark, accounts=[(1, 1, "SAVINGS", 5)]), str(tmp_path)
    )

    metrics_df = stages.refresh_dashboard(make_stored_tables(spark), str(tmp_path))

    published = set(collect_multiset(metrics_df, "panel", "value"))
    assert published == {("table_counts", 0), ("auth_success_rate", 0)}


def test_audit_and_load_do_not_snapshot_raw_json(spark, tmp_path, monkeypatch):
    def snapshot_spy(df):
        snapshot_columns.update(df.columns)
        return snapshot(df)

    folder = f"{tmp_path}/delivery"
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    write_json_batch(make_staged_tables(spark, customers=[(1, "a", " Lê ")]), folder)
    snapshot_columns = set()
    monkeypatch.setattr(json_files, "snapshot", snapshot_spy)

    handover.audit_folder(spark, folder, warehouse.read(), folder)
    handover.load_folder(folder, warehouse, "first")

    assert "name" in snapshot_columns and "record_json" not in snapshot_columns
    assert collect_multiset(
        warehouse.read()["customers"], "customer_id", "name"
    ) == to_multiset([(1, " Lê ")])
