"""Tests for the risk rules on handcrafted customers and for edge cases of the legacy daily total."""

import random
import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from ledgerwatch.functions.money import format_money
from ledgerwatch.plans.stages import alert_table, run_audit
from ledgerwatch.risk.audit import audit
from ledgerwatch.risk.context import stored_spend
from ledgerwatch.risk.rules import Policy
from ledgerwatch.risk.totals import with_legacy_daily_total
from ledgerwatch.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    make_df,
    get_physical_plan,
    recorded_writes,
    collect_multiset,
    measure_scratch_rows,
    make_staged_tables,
    make_stored_tables,
)

MONDAY = datetime(2025, 3, 3, 12)
TUESDAY = datetime(2025, 3, 4, 12)
UNVERIFIED_DEVICE_MESSAGE = "Transaction from unverified device"


def high(millions):
    return f"Transaction {millions},000,000 VND without strong auth"


def daily_limit_message(millions):
    return f"Daily total {millions},000,000 VND without strong auth"


def make_transfer(account, millions, device=None, ts=MONDAY):
    return (
        None,
        account,
        1,
        device or account,
        "TRANSFER",
        Decimal(millions * 10**6),
        ts,
    )


# Customer n owns account n and device n. Each case is (transaction, expected alerts, expected alerts in literal mode).
CASES = [
    (make_transfer(1, 6), [], []),
    (make_transfer(1, 6), [], []),
    (make_transfer(1, 6), [], [daily_limit_message(30)]),
    (make_transfer(1, 6), [daily_limit_message(24)], [daily_limit_message(36)]),
    (make_transfer(2, 10), [], []),
    (make_transfer(2, 10, ts=TUESDAY), [], [daily_limit_message(30)]),
    (make_transfer(3, 25), [high(25)], [high(25)]),
    (make_transfer(4, 25), [], [high(25), daily_limit_message(25)]),
    (
        make_transfer(5, 11),
        [high(11), UNVERIFIED_DEVICE_MESSAGE],
        [high(11), UNVERIFIED_DEVICE_MESSAGE],
    ),
    (
        make_transfer(6, 21),
        [high(21), daily_limit_message(21)],
        [high(21), daily_limit_message(21)],
    ),
    (make_transfer(6, 1, device=60), [], []),
    (make_transfer(6, 1), [], []),
    (make_transfer(7, 15), [high(15)], [high(15)]),
    (make_transfer(8, 5), [daily_limit_message(21)], [daily_limit_message(21)]),
    (make_transfer(9, 1), [UNVERIFIED_DEVICE_MESSAGE], []),
    (make_transfer(404, 50), [], []),
]


@pytest.fixture(scope="module")
def batch(spark):
    return make_staged_tables(
        spark,
        accounts=[(n, n) for n in range(1, 9)],
        devices=[(n, n, None, None, n not in (5, 8)) for n in (*range(1, 9), 60)],
        transactions=[row for row, *_ in CASES],
        auth_logs=[
            (1, 3, 3, "OTP", "SUCCESS"),
            (2, 4, 4, "Biometric", "SUCCESS"),
            (3, 5, 5, "BIOMETRIC", "FAIL"),
            (4, 6, 60, "OTP", "SUCCESS"),
            (5, 7, 7, "BIOMETRIC", "SUCCESS", TUESDAY),
            (6, 7, 7, "Password", "SUCCESS", MONDAY),
        ],
    )


@pytest.fixture(scope="module")
def history(spark):
    verified_device = (8, 8, None, None, True)
    return make_stored_tables(
        spark,
        accounts=[(9, 9)],
        devices=[verified_device],
        transactions=[make_transfer(8, 16)],
    )


@pytest.mark.parametrize("literal", [False, True])
def test_rules_raise_exactly_the_expected_alerts(batch, history, literal):
    alerts_df = audit(batch, history, literal=literal)

    assert collect_multiset(alerts_df, "seq", "description") == to_multiset(
        (seq, message)
        for seq, case in enumerate(CASES)
        for message in case[2 if literal else 1]
    )


def test_limits_and_strong_auth_methods_are_configurable(batch, history):
    policy = Policy(
        high_value_limit=21_000_000, high_value_methods=("OTP",), daily_limit=23_000_000
    )

    alerts_df = audit(batch, history, policy).where("alert_level = 'HIGH'")

    assert collect_multiset(alerts_df, "seq", "description") == to_multiset(
        [(3, daily_limit_message(24)), (7, high(25))]
    )


def test_audit_without_transactions_writes_empty_alert_table(spark, tmp_path):
    alerts_df = run_audit(
        make_staged_tables(spark, accounts=[(1, 1)]), None, str(tmp_path)
    )

    assert alert_table(spark, str(tmp_path)).exists()
    assert alerts_df.count() == 0 and "created_at" in alerts_df.columns


def test_format_money_rounds_half_to_even(spark):
    amounts = ["10000000.50", "10000001.50", "9999999999999998.51"]

    formatted = (
        spark.range(1).select(*[format_money(lit(Decimal(a))) for a in amounts]).first()
    )

    assert tuple(formatted) == ("10,000,000", "10,000,002", "9,999,999,999,999,999")


def test_legacy_daily_total_is_exact_for_hot_customer_oscillating_around_limit(
    tiny_tasks,
):
    rng = random.Random(1)
    amounts_by_customer = {1: [-9, -4, 0, 5, 9], 2: [1, 3], 3: [-2, 0]}
    rows = []
    expected = []
    running_totals = dict.fromkeys(amounts_by_customer, 0)
    for seq in range(180):
        customer_id = rng.choice(list(amounts_by_customer))
        amount = rng.choice(amounts_by_customer[customer_id])
        stored_spend = rng.choice([0, 0, 15, 40])
        total = running_totals[customer_id] + amount + stored_spend
        running_totals[customer_id] += amount if total > 20 else 2 * amount
        rows.append((seq, customer_id, amount, stored_spend, "PASSWORD"))
        expected.append((seq, total))
    money_fields = "amount decimal(18,2), stored_spend decimal(18,2)"
    schema = f"seq bigint, customer_id bigint, {money_fields}, auth_method string"

    with recorded_writes() as plans:
        totals_df = with_legacy_daily_total(
            make_df(tiny_tasks, rows, schema), Policy(daily_limit=20)
        )

    assert collect_multiset(totals_df, "seq", "daily_total") == to_multiset(expected)
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*plans, get_physical_plan(totals_df)])
    )


def test_oscillating_customer_does_not_cause_rewrites_of_other_customers(tiny_tasks):
    oscillating_rows = [(seq, 0, 9 * (-1) ** seq, 15, "PASSWORD") for seq in range(150)]
    other_rows = [(seq, seq, 1, 0, "PASSWORD") for seq in range(150, 2150)]
    money_fields = "amount decimal(18,2), stored_spend decimal(18,2)"
    schema = f"seq bigint, customer_id bigint, {money_fields}, auth_method string"
    df = make_df(tiny_tasks, oscillating_rows + other_rows, schema)

    _, rows_written = measure_scratch_rows(
        tiny_tasks, lambda: with_legacy_daily_total(df, Policy(daily_limit=20))
    )

    assert rows_written <= 4 * len(other_rows) + 8 * len(oscillating_rows)


def test_get_stored_spend_prunes_partitions_outside_batch_months(spark, tmp_path):
    january_transfer = make_transfer(1, 3, ts=datetime(2025, 1, 3))
    history = make_stored_tables(
        spark,
        transactions=[
            january_transfer,
            make_transfer(1, 2),
            make_transfer(1, 4, ts=TUESDAY),
        ],
    )
    warehouse = Warehouse.from_history(
        {"transactions": history["transactions"]}, str(tmp_path)
    )
    # Corrupt the January partition so that the query fails unless it is pruned.
    (january_file,) = tmp_path.rglob("txn_month=2025-01-01/*.parquet")
    january_file.write_text("not parquet")
    staged_df = make_staged_tables(spark, transactions=[make_transfer(1, 1)])[
        "transactions"
    ]

    spend_df = stored_spend(warehouse.read()["transactions"], staged_df)

    assert collect_multiset(spend_df) == to_multiset([(1, MONDAY.date(), 1, 2_000_000)])
