"""Tests for dashboard metric edge cases and the error bounds of approximate aggregations."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from ledgerwatch.analytics import dashboard, estimates, queries, sql
from tests.support import to_multiset, make_df, read_rows, collect_multiset, run_sql


@pytest.fixture(params=["odd_dir", "larger_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def collect_histogram(spark, *amounts):
    rows = [(amount and Decimal(amount),) for amount in amounts]
    return sorted(
        dashboard.compute_amount_histogram(
            make_df(spark, rows, "amount decimal(15,2)")
        ).collect()
    )


def assert_approx_quantiles(values, quantiles, probabilities):
    values = sorted(values)
    for quantile, probability in zip(quantiles, probabilities, strict=True):
        min_rank = bisect_left(values, quantile) + 1
        max_rank = bisect_right(values, quantile)
        tolerance = 0.001 * len(values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= probability * len(values)
            <= max_rank + tolerance
        )


def test_histogram_bins_include_lower_bound_and_last_bin_includes_max(spark):
    bins = collect_histogram(spark, "-0.30", "-0.01", "0.00", "0.60", None)

    assert [row.bin for row in bins] == list(range(1, 31))
    assert [row.bin for row in bins if row.txn_count] == [1, 10, 11, 30]
    assert (bins[0].bin_low, bins[10].bin_low, bins[-1].bin_high) == (-0.3, 0.0, 0.6)


def test_histogram_handles_identical_or_null_amounts(spark):
    assert collect_histogram(spark, "7.25", "7.25") == [(1, 7.25, 7.25, 2)]
    assert collect_histogram(spark, None) == []


def test_box_plot_balance_on_iqr_fence_is_not_an_outlier(spark):
    balances = {"A": [1, 2, 3, 4, 100], "B": [1, 2, 3, 4, 7], "C": [5]}
    rows = [(1, name, balance) for name in balances for balance in balances[name]]
    accounts_df = make_df(
        spark, rows, "account_id bigint, account_type string, balance decimal(15,2)"
    )

    assert collect_multiset(
        dashboard.compute_balance_box_stats(accounts_df)
    ) == to_multiset(
        [
            ("A", 5, 2, 3, 4, 1, 4, 1),
            ("B", 5, 2, 3, 4, 1, 7, 0),
            ("C", 1, 5, 5, 5, 5, 5, 0),
        ]
    )


@pytest.mark.parametrize(
    "statuses, expected",
    [
        ([], (0.0, "0-50", False)),
        (["SUCCESS", "FAIL", None, "success"], (25.0, "0-50", False)),
        (["SUCCESS", "FAIL"], (50.0, "50-80", False)),
        (["SUCCESS"] * 4 + ["FAIL"], (80.0, "80-100", False)),
        (["SUCCESS"] * 9 + ["FAIL"], (90.0, "80-100", True)),
    ],
)
def test_gauge_bands_include_lower_bound(spark, statuses, expected):
    logins_df = make_df(spark, zip(statuses), "auth_status string")

    assert dashboard.compute_success_gauge(logins_df).first()[2:] == expected


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.devices_per_customer, sql.DEVICE_COUNT_DISTRIBUTION),
        (queries.device_verification, sql.VERIFICATION_SHARES),
        (queries.account_type_mix, sql.ACCOUNT_TYPE_SHARES),
        (queries.auth_method_usage, sql.AUTH_METHOD_COUNTS),
        (queries.daily_transactions, sql.DAILY_TOTALS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_panel_row_order_matches_sql(spark, odd_dir, query, statement):
    labels = [row[0] for row in query(spark, odd_dir).collect()]

    assert labels == run_sql(odd_dir, statement)[0].to_pylist()


def test_approx_balance_quartiles(spark, folder):
    groups = defaultdict(list)
    for row in read_rows(folder, "stored_accounts"):
        if None not in (row["account_type"], row["currency"], row["balance"]):
            groups[row["account_type"], row["currency"]].append(row["balance"])

    actual = queries.approx_balance_quartiles(spark, folder).collect()

    assert to_multiset((*row[:4], row.max_balance) for row in actual) == to_multiset(
        (*key, len(values), min(values), max(values)) for key, values in groups.items()
    )
    for row in actual:
        assert_approx_quantiles(
            groups[row[:2]], [row.q1, row.median, row.q3], [0.25, 0.5, 0.75]
        )


def test_approx_daily_percentiles(spark, folder):
    amounts_by_day = defaultdict(list)
    for row in read_rows(folder, "stored_transactions"):
        if None not in (row["ts"], row["amount"]):
            amounts_by_day[row["ts"].date()].append(row["amount"])

    actual = queries.approx_daily_amount_percentiles(spark, folder).collect()

    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (day, len(values), sum(v > 10_000_000 for v in values))
        for day, values in amounts_by_day.items()
    )
    for row in actual:
        assert_approx_quantiles(
            amounts_by_day[row.txn_date], row[3:], [0.5, 0.95, 0.99]
        )


def test_approx_active_accounts_counts_distinct_ids_per_period(spark, folder):
    rows = [row for row in read_rows(folder, "stored_transactions") if row["ts"]]
    first_day = min(row["ts"].date() for row in rows)
    periods = defaultdict(list)
    for row in rows:
        day = row["ts"].date()
        for period in [
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", first_day),
        ]:
            periods[period].append(row)

    actual = queries.approx_active_accounts(spark, folder).collect()

    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (*key, len(periods[key])) for key in periods
    )
    for row in actual:
        for estimate, column in zip(row[3:], ["from_account_id", "device_id"]):
            exact = len({txn[column] for txn in periods[row[:2]]} - {None})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_heavy_hitters_are_exact(spark, folder):
    rows = read_rows(folder, "stored_transactions")
    counts = Counter(
        (role, row[name])
        for row in rows
        for role, name in estimates.ROLE_ID_COLUMNS.items()
    )

    assert collect_multiset(queries.approx_heavy_hitters(spark, folder)) == to_multiset(
        (*key, n)
        for key, n in counts.items()
        if None not in key and n >= 0.002 * len(rows)
    )
