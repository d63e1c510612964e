"""Apply the risk rules to a batch or the full history, and report on the results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    localtimestamp,
    struct,
)

from ledgerwatch.functions.money import coalesce_zero, total
from ledgerwatch.operators.joins import lookup_join, union_all
from ledgerwatch.operators.numbering import number_rows
from ledgerwatch.risk import context
from ledgerwatch.risk.rules import Policy, generate_alerts
from ledgerwatch.risk.totals import (
    with_legacy_daily_total,
    with_daily_total,
    with_running_spend,
)
from ledgerwatch.schema import Tables
from ledgerwatch.sources.datasets import empty_history, get_session, fill_missing_tables
from ledgerwatch.sources.scratch import snapshot

ALERT_COLUMNS = [
    "seq",
    "alert_type",
    "transaction_id",
    "customer_id",
    "alert_level",
    "description",
]
ALERT_SCHEMA = (
    "seq bigint, alert_type string, transaction_id bigint, customer_id bigint,"
    " alert_level string, description string"
)


def audit(
    batch: Tables,
    history: Tables | None = None,
    policy: Policy = Policy(),
    literal: bool = False,
) -> DataFrame:
    """Return the alerts for a batch's transactions, with the processing time as `created_at`.

    Args:
        batch: The incoming tables. Missing tables are treated as empty.
        history: The warehouse tables before the batch is loaded, to avoid double-counting spend.
        literal: Reproduce legacy behaviour: account owners come from the batch only, auth methods
            are case-sensitive, and the daily total carries over across days.
    """
    batch = fill_missing_tables(batch)
    history = history or empty_history(get_session(batch))
    if literal:
        enriched_df = snapshot(context.enrich(batch, history, literal=True))
        transactions = with_legacy_daily_total(enriched_df, policy)
    else:
        transactions = compute_daily_totals(batch, history, policy)
    alerts = generate_alerts(transactions, policy.rules())
    return alerts.select(*ALERT_COLUMNS, localtimestamp().alias("created_at"))


def compute_daily_totals(
    batch: Tables, history: Tables, policy: Policy, device: bool = True
) -> DataFrame:
    """Return the batch's enriched transactions with their `daily_total`."""
    with_owner_df = context.enrich(
        batch, history, method=False, device=False, spend=False
    )
    return with_daily_total(
        context.enrich(batch, history, device=device), policy, with_owner_df
    )


def with_alert_ids(alerts: DataFrame, stored_alerts: DataFrame) -> DataFrame:
    """Add an `alert_id` that starts after the maximum stored id."""
    max_alert_id = stored_alerts.select(coalesce_zero(F.max("alert_id"))).scalar()
    key_columns = [name for name in alerts.columns if name != "created_at"]
    return number_rows(alerts, "alert_id", key_columns, after=max_alert_id)


def enrich_stored_transactions(history: Tables, policy: Policy = Policy()) -> DataFrame:
    """Enrich stored transactions with the columns the rules need, using stored tables only.

    Stored rows have no arrival order, so logins and totals are ordered by timestamp, then id. A
    transaction with a null timestamp has no date and gets a `daily_total` of 0.
    """
    logins = context.filter_successful_logins(history["auth_logs"])
    df = history["transactions"].select(
        "transaction_id", "from_account_id", "device_id", "amount", "ts"
    )
    with_owner_df = context.with_owner(df, history["accounts"])
    df = context.with_auth_method(
        with_owner_df, context.get_latest_logins(logins, struct("ts", "auth_id"))
    )
    df = context.with_device_status(df, history["devices"].filter("is_verified"))
    df = df.drop("from_account_id", "device_id")
    df = with_running_spend(df, policy, ["ts", "transaction_id"], with_owner_df)
    return df.withColumn("daily_total", expr("if(ts IS NULL, 0, running_amount)"))


def find_missed_alerts(
    history: Tables, stored_alerts: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Apply the rules to the history and return the alerts that are not yet stored."""
    alerts = generate_alerts(
        enrich_stored_transactions(history, policy), policy.rules()
    )
    stored_keys_df = stored_alerts.select("transaction_id", "alert_type").distinct()
    missed_df = lookup_join(alerts, stored_keys_df, stored_keys_df.columns, "left_anti")
    return missed_df.select(*ALERT_COLUMNS[1:], localtimestamp().alias("created_at"))


def summarize_rule_overlap(
    batch: Tables, history: Tables, policy: Policy = Policy()
) -> DataFrame:
    """Aggregate transactions, customers, violations and amounts by combination of violated rules."""
    rule_names = ["high_value", "unverified_device", "daily_limit"]
    flags = [
        rule.is_broken.alias(name) for name, rule in zip(rule_names, policy.rules())
    ]
    violation_count_expr = " + ".join(f"int({name})" for name in rule_names)
    return (
        compute_daily_totals(batch, history, policy)
        .select(*flags, "customer_id", "amount")
        .groupBy(*rule_names)
        .agg(
            count("*").alias("txn_count"),
            count_distinct("customer_id").alias("customer_count"),
            expr(f"sum({violation_count_expr}) AS violation_count"),
            total("amount").alias("total_amount"),
        )
    )


def compare_audit_modes(
    batch: Tables, history: Tables, policy: Policy = Policy()
) -> DataFrame:
    """Return the alerts raised in only one mode, with `raised_by` set to CURRENT or LITERAL."""
    modes = {"CURRENT": False, "LITERAL": True}
    alerts = union_all(
        audit(batch, history, policy, literal).withColumn("mode", lit(mode))
        for mode, literal in modes.items()
    )
    return (
        alerts.groupBy("seq", "alert_type", "transaction_id", "customer_id")
        .agg(expr("if(count(*) = 1, max(mode), NULL) AS raised_by"))
        .filter("raised_by IS NOT NULL")
    )


def count_alerts_by_limit(
    batch: Tables, history: Tables, limits: Sequence[int], policy: Policy = Policy()
) -> DataFrame:
    """Count alerts and alerted customers per limit for the high-value and daily limit rules.

    Daily totals do not depend on the limit, so all limits are evaluated in a single pass.
    """
    scenarios = []
    for limit in limits:
        candidate_policy = replace(policy, high_value_limit=limit, daily_limit=limit)
        scenarios += [
            (limit, candidate_policy.high_value_rule()),
            (limit, candidate_policy.daily_limit_rule()),
        ]

    transactions = compute_daily_totals(batch, history, policy, device=False)
    customer_counts_df = transactions.groupBy("customer_id").agg(
        *[
            count_if(rule.is_broken).alias(f"trial_{i}")
            for i, (_, rule) in enumerate(scenarios)
        ]
    )
    summary_structs = ", ".join(
        f"struct('{rule.alert_type}' AS alert_type, {limit}L AS limit_amount,"
        f" coalesce(sum(trial_{i}), 0) AS alert_count, count_if(trial_{i} > 0) AS customer_count)"
        for i, (limit, rule) in enumerate(scenarios)
    )
    return customer_counts_df.selectExpr(f"inline(array({summary_structs}))")
