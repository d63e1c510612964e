"""Reporting queries over the stored tables in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.analytics import alerts, customers, dashboard, estimates
from ledgerwatch.sources.datasets import read_stored


def table_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row counts of the six warehouse tables, used as the dashboard's summary KPIs."""
    return dashboard.row_counts(read_stored(spark, sf_dir))


def devices_per_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count customers by the number of devices they own."""
    return dashboard.compute_device_count_distribution(
        read_stored(spark, sf_dir)["devices"]
    )


def device_verification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and share of verified and unverified devices."""
    return dashboard.compute_verification_shares(read_stored(spark, sf_dir)["devices"])


def account_type_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and share of accounts per type."""
    return dashboard.compute_account_type_shares(read_stored(spark, sf_dir)["accounts"])


def balance_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact box plot statistics for balances per account type."""
    return dashboard.compute_balance_box_stats(read_stored(spark, sf_dir)["accounts"])


def balance_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the accounts shown as outliers in the balance box plot."""
    return dashboard.find_balance_outliers(read_stored(spark, sf_dir)["accounts"])


def amount_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a histogram of transaction amounts with 30 equal-width bins."""
    return dashboard.compute_amount_histogram(
        read_stored(spark, sf_dir)["transactions"]
    )


def daily_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily transaction counts and totals in ascending date order."""
    return dashboard.compute_daily_totals(
        read_stored(spark, sf_dir)["transactions"]
    ).orderBy("txn_date")


def auth_method_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count login attempts per authentication method."""
    return dashboard.count_auth_methods(read_stored(spark, sf_dir)["auth_logs"])


def auth_success_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the overall login success rate, its gauge band and whether it meets the target."""
    return dashboard.compute_success_gauge(read_stored(spark, sf_dir)["auth_logs"])


def approx_balance_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate balance quartiles per account type and currency."""
    return estimates.estimate_balance_quartiles(read_stored(spark, sf_dir)["accounts"])


def approx_daily_amount_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily p50, p95 and p99 transaction amounts, to help calibrate the risk limits."""
    return estimates.estimate_daily_percentiles(
        read_stored(spark, sf_dir)["transactions"]
    )


def approx_active_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct active accounts and devices per day, per week and overall."""
    return estimates.estimate_active_ids(read_stored(spark, sf_dir)["transactions"])


def approx_heavy_hitters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the senders, receivers and devices with a disproportionate share of transactions."""
    return estimates.find_heavy_hitters(read_stored(spark, sf_dir)["transactions"])


def customer_risk_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one profile per customer with device, account, spending, login and alert metrics."""
    return customers.build_risk_profiles(read_stored(spark, sf_dir))


def alert_review_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one review case per alerted transaction, with its alerts, sender and device."""
    return alerts.build_review_cases(read_stored(spark, sf_dir))


def daily_alert_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fraction of transactions that triggered an alert, per date and alert type."""
    return alerts.compute_daily_alert_rates(read_stored(spark, sf_dir))


def top_alerted_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 customers per alert type, ranked by alerted transaction count."""
    return alerts.get_top_alerted_customers(read_stored(spark, sf_dir))
