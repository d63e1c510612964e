"""Tests that SQL can query warehouse tables by name and always sees their current state."""

import re
from datetime import datetime

import pytest

from ledgerwatch.plans.queries import _query_table_totals
from ledgerwatch.schema import TRANSACTIONS
from ledgerwatch.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    list_files_with_mtime,
    get_physical_plan,
    collect_multiset,
    make_stored_tables,
)


def test_named_tables_reflect_appends_compactions_and_rollbacks(spark, tmp_path):
    def append_run(run_id, *ids):
        rows = [(txn_id, 1, 1, 1, "", 5, datetime(2025, 3, 3)) for txn_id in ids]
        transactions_df = make_stored_tables(session, transactions=rows)["transactions"]
        validated_df = transactions_df.filter(
            "assert_true(transaction_id > 0, 'lost') IS NULL"
        )
        Warehouse(session, f"{tmp_path}/").append(TRANSACTIONS, validated_df, run_id)

    def query_ids():
        return [txn_id for (txn_id,) in session.sql(query).collect()]

    session = spark.newSession()
    query = "SELECT TransactionID FROM Transaction ORDER BY 1"
    warehouse = Warehouse(session, str(tmp_path))
    warehouse.name_tables()
    assert query_ids() == [] and not spark.newSession().catalog.tableExists(
        "Transaction"
    )
    assert session.table("RiskAlerts").columns[2:5] == [
        "TransactionID",
        "AlertType",
        "AlertLevel",
    ]

    append_run("monday", 1)
    append_run("tuesday", 2)
    with pytest.raises(Exception, match="lost"):
        append_run("wednesday", 3, -1)
    assert query_ids() == [1, 2]

    warehouse.compact()
    (compacted_file,) = session.table("Transaction").inputFiles()
    assert query_ids() == [1, 2] and f"{tmp_path}/transactions/merged" in compacted_file
    files_before = list_files_with_mtime(tmp_path)
    warehouse.name_tables()
    assert query_ids() == [1, 2] and list_files_with_mtime(tmp_path) == files_before

    warehouse.withdraw("monday")
    assert query_ids() == [2]


def test_table_totals_avoid_partial_sums_per_id(spark, tmp_path):
    session = spark.newSession()
    rows = [(txn_id, 1, 1, 1, "", 5) for txn_id in (1, 1, 4, None)]
    history = {
        "transactions": make_stored_tables(session, transactions=rows)["transactions"]
    }
    Warehouse.from_history(history, str(tmp_path)).name_tables()

    totals_df = _query_table_totals(session, TRANSACTIONS)

    assert not re.search(r"keys=\[\w.*sum\(", get_physical_plan(totals_df))
    assert collect_multiset(
        totals_df, "row_count", "distinct_ids", "id_sum", "money"
    ) == to_multiset([(4, 2, 6, 20)])
