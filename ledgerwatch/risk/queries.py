"""Risk queries over a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.risk import audit, context, networks, patterns
from ledgerwatch.risk.rules import Policy, Rule, generate_alerts
from ledgerwatch.risk.totals import with_running_spend
from ledgerwatch.sources.datasets import read_dataset, read_staged, read_stored

CANDIDATE_LIMITS = (5_000_000, 10_000_000, 20_000_000, 50_000_000, 100_000_000)


def last_successful_auth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the batch's last successful login per customer and device, by arrival order."""
    return context.get_last_delivered_logins(read_staged(spark, sf_dir)["auth_logs"])


def account_daily_spend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored spend per account and day, as used by the daily limit rule."""
    return context.aggregate_daily_spend(read_stored(spark, sf_dir)["transactions"])


def enrich_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return batch transactions with their owner, auth method, device status and stored spend."""
    return context.enrich(*read_dataset(spark, sf_dir)).select(
        "seq",
        "transaction_id",
        "customer_id",
        "amount",
        "txn_date",
        "auth_method",
        "device_verified",
        "stored_spend",
    )


def running_daily_spend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's running daily spend and whether strong auth has been seen so far."""
    transactions = context.enrich(
        *read_dataset(spark, sf_dir), device=False, spend=False
    )
    return with_running_spend(transactions, Policy()).select(
        "seq",
        "customer_id",
        "txn_date",
        "running_count",
        "running_amount",
        "strong_auth_seen",
    )


def high_value_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for batch transactions above 10 million VND without biometric auth."""
    transactions = context.enrich(
        *read_dataset(spark, sf_dir), device=False, spend=False
    )
    return _select_rule_alerts(
        transactions, Policy().high_value_rule(), evidence="amount"
    )


def unverified_device_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for batch transactions from devices verified in neither batch nor history."""
    transactions = context.enrich(
        *read_dataset(spark, sf_dir), method=False, spend=False
    )
    return _select_rule_alerts(
        transactions, Policy().device_rule(), evidence="device_id"
    )


def daily_limit_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts where a customer's daily total exceeds 20 million VND without strong auth."""
    policy = Policy()
    totals_df = audit.compute_daily_totals(
        *read_dataset(spark, sf_dir), policy, device=False
    )
    return _select_rule_alerts(
        totals_df, policy.daily_limit_rule(), evidence="daily_total"
    )


def violation_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the batch's violations for each combination of the three rules."""
    return audit.summarize_rule_overlap(*read_dataset(spark, sf_dir))


def audit_mode_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the alerts that differ between the current and literal (legacy) audit modes."""
    return audit.compare_audit_modes(*read_dataset(spark, sf_dir))


def limit_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the alerts and alerted customers for each candidate limit."""
    return audit.count_alerts_by_limit(*read_dataset(spark, sf_dir), CANDIDATE_LIMITS)


def auth_method_at_transaction_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest login as of each stored transaction. The rules may use a later login."""
    return patterns.get_logins_at_transaction_time(read_stored(spark, sf_dir))


def foreign_device_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stored transactions made on another customer's device."""
    return patterns.find_foreign_device_transactions(read_stored(spark, sf_dir))


def inactive_account_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the amounts sent and received by frozen and closed accounts."""
    return patterns.summarize_inactive_account_activity(read_stored(spark, sf_dir))


def split_payment_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return small payments whose rolling 24-hour total per customer exceeds 20 million VND."""
    return patterns.find_split_payments(read_stored(spark, sf_dir))


def failed_login_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return streaks of three or more failed logins on a device, and whether a success followed."""
    return patterns.find_failed_login_streaks(read_stored(spark, sf_dir)["auth_logs"])


def customer_identity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster customer ids by shared national ids, so related sign-ups form a single case."""
    batch, history = read_dataset(spark, sf_dir)
    return networks.find_identity_clusters(batch["customers"], history["customers"])


def shared_device_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return groups of customers connected by shared devices."""
    return networks.find_shared_device_groups(read_stored(spark, sf_dir))


def trace_alerted_funds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the accounts that funds from large alerted transfers could have reached, and when."""
    return networks.trace_reachable_accounts(read_stored(spark, sf_dir))


def _select_rule_alerts(
    transactions: DataFrame, rule: Rule, evidence: str
) -> DataFrame:
    return generate_alerts(transactions, [rule]).select(
        "seq",
        "transaction_id",
        "customer_id",
        evidence,
        "alert_type",
        "alert_level",
        "description",
    )
