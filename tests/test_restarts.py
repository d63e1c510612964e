"""Tests that an interrupted daily run resumes from its prepared tables unless they are stale."""

from datetime import datetime
from pathlib import Path

import pytest
from ledgerwatch.schema import AUTH_LOGS, SPECS_BY_NAME
from ledgerwatch.sources.tables import empty_table
from ledgerwatch.sources.warehouse import Warehouse
from tests.support import make_stored_tables

NOON = datetime(2025, 3, 3, 12)


def test_prepared_tables_are_reused_only_if_config_warehouse_and_files_are_unchanged(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    tables = {
        name: empty_table(spark, spec.stored_schema)
        for name, spec in SPECS_BY_NAME.items()
    }
    tables["auth_logs"] = make_stored_tables(spark, auth_logs=[(9, 7, 1)])["auth_logs"]
    pending_writes = warehouse.prepare(tables, "monday", "strict")
    warehouse.publish({"customers": pending_writes.pop("customers")})

    assert warehouse.prepared("monday", "strict") == pending_writes
    assert warehouse.prepared("monday", "lenient") == {}

    warehouse.append(AUTH_LOGS, tables["auth_logs"], "tuesday")
    assert warehouse.prepared("monday", "strict") == {}
    warehouse.withdraw("tuesday")
    assert warehouse.prepared("monday", "strict") == pending_writes

    part_file = next(Path(pending_writes["auth_logs"].folder).rglob("part-*"))
    content = part_file.read_bytes()
    part_file.unlink()
    assert warehouse.prepared("monday", "strict") == {}
    part_file.write_bytes(content)
    assert warehouse.prepared("monday", "strict") == pending_writes

    warehouse.withdraw("monday")
    assert warehouse.prepared("monday", "strict") == {}
