"""Tests for detecting warehouse corruption. Files are deliberately emptied or modified."""

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq

from ledgerwatch.cli import main
from ledgerwatch.plans.integrity import check_integrity
from ledgerwatch.schema import DEVICES
from ledgerwatch.sources.facts import LookupKeys
from ledgerwatch.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    collect_multiset,
    make_staged_tables,
    make_stored_tables,
)


def rewrite_parquet_files(folder, transform):
    for file in Path(folder).rglob("part-*.parquet"):
        pq.write_table(transform(pq.ParquetFile(file).read()), file)
        file.with_name(f".{file.name}.crc").unlink()


def collect_violations(warehouse):
    failed_df = check_integrity(warehouse).filter("NOT passed")
    return collect_multiset(failed_df, "table_name", "kind", "field", "violating_rows")


def test_counts_missing_rows_and_constraint_violations(indexed, tmp_path):
    history = make_stored_tables(
        indexed, customers=[(1, "a"), (2, "a")], devices=[(1, 1), (2, 404), (3,)]
    )
    history = {name: history[name] for name in ("customers", "devices")}
    warehouse = Warehouse.from_history(history, str(tmp_path))
    warehouse.append(
        DEVICES,
        make_stored_tables(indexed, devices=[(4, 1), (5, 2)])["devices"],
        "monday",
    )
    warehouse.keep_tallies()

    rewrite_parquet_files(tmp_path / "devices" / "run=monday", lambda table: table[:0])

    assert collect_violations(warehouse) == to_multiset(
        [
            ("customers", "KEY", "national_id", 1),
            ("devices", "REFERENCE", "customer_id", 1),
            ("devices", "COUNT", None, 2),
            ("devices", "KEY_TABLE", None, 2),
        ]
    )
    assert main(["verify", "--warehouse", str(tmp_path)]) == 1


def test_corrupt_key_table_is_detected_and_rebuilt(indexed, tmp_path):
    def corrupt_key_table(table):
        table = table.filter(pc.field("id") != 1)
        flags = pc.xor(table["is_verified"], pc.equal(table["id"], 2))
        return table.set_column(
            table.column_names.index("is_verified"), "is_verified", flags
        )

    def look_up_devices():
        lookup_keys = LookupKeys.by(make_staged_tables(indexed, devices=devices))
        return collect_multiset(warehouse.read().find(lookup_keys), "id", "is_verified")

    devices = [(device_id, 7, "", "", True) for device_id in (1, 2, 3)]
    warehouse = Warehouse(indexed, str(tmp_path))
    warehouse.keys().rebuild()
    assert warehouse.keys().mismatches().isEmpty()
    warehouse.append(
        DEVICES, make_stored_tables(indexed, devices=devices)["devices"], "monday"
    )
    warehouse.compact()
    assert collect_multiset(warehouse.keys().mismatches()) == to_multiset(
        [("devices", 3, 0)]
    )

    rewrite_parquet_files(tmp_path / "keys", corrupt_key_table)

    assert look_up_devices() == to_multiset([(2, False), (3, True)])
    assert collect_multiset(warehouse.keys().mismatches()) == to_multiset(
        [("devices", 3, 3)]
    )
    assert main(["reindex", "--warehouse", str(tmp_path)]) == 0
    assert look_up_devices() == to_multiset([(1, True), (2, True), (3, True)])
    assert collect_multiset(warehouse.keys().mismatches()) == to_multiset(
        [("devices", 3, 0)]
    )
