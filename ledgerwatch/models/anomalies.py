"""Anomaly detection for incoming transactions that violate no rule but deviate from history.

Each transaction has five categorical features, most of them relative to the sender's history. The
model stores the historical frequency of each feature value, and the score is the sum of the
surprisals (negative log frequencies) of a transaction's values (Goldstein and Dengel,
"Histogram-based outlier score", 2012). It is unsupervised and reports which feature contributed
most to a score.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    min_by,
    stddev_pop,
    struct,
    when,
)

from ledgerwatch.operators.joins import lookup_join, union_all
from ledgerwatch.operators.running import asof_join, with_running_totals
from ledgerwatch.risk.audit import audit
from ledgerwatch.risk.rules import Policy
from ledgerwatch.schema import Tables
from ledgerwatch.sources.datasets import fill_missing_tables
from ledgerwatch.sources.scratch import snapshot
from ledgerwatch.sources.tables import Table

# Pseudo-count that shrinks each sender's amount baseline towards the global baseline.
_PRIOR_PAYMENTS = 3

_PAYEE_PAIR = ["from_account_id", "to_account_id"]
_DEVICE_PAIR = ["from_account_id", "device_id"]

# Each feature has low cardinality and is null when its inputs are missing.
# `*_uses` count the sender's other historical transactions with the same payee or device.
FEATURES = {
    "amount": """CASE WHEN amount <= 0 THEN 'not positive'
                      WHEN z_score > 1 THEN least(floor(z_score), 4) || '+ deviations above usual'
                      WHEN amount > 0 THEN 'usual' END""",
    "time": "'from ' || lpad(string(hour(ts) DIV 3 * 3), 2, '0') || ':00'",
    "payee": """CASE WHEN to_account_id = from_account_id THEN 'same account'
                     WHEN payee_uses > 0 THEN 'paid before'
                     WHEN to_account_id IS NOT NULL THEN 'new' END""",
    "device": """CASE WHEN device_owner != account_owner
                          THEN if(device_uses > 0, 'foreign, used before', 'foreign and new')
                      WHEN device_uses > 0 THEN 'used before'
                      WHEN device_id IS NOT NULL AND history_count > 0 THEN 'new' END""",
    "logins": """CASE WHEN latest.ts >= ts - INTERVAL 15 MINUTES THEN 'just after a failure'
                      WHEN ts IS NOT NULL THEN 'no recent failure' END""",
}

MODEL_SCHEMA = ", ".join(
    [*[f"{feature} string" for feature in FEATURES], "txn_count bigint"]
)


@dataclass(frozen=True)
class AnomalyModel:
    """The surprisal of each feature value, and the score threshold for flagging an anomaly."""

    surprises: dict[str, dict[str, float]]
    unseen: float
    threshold: float

    @classmethod
    def load(cls, counts_table: Table, contamination: float = 0.01) -> AnomalyModel:
        """Load the model from saved counts: one row per value combination, a few thousand at most.

        Args:
            contamination: The maximum fraction of the history that may score above the threshold.
        """
        rows = counts_table.read().collect()
        txn_count = sum(row.txn_count for row in rows)
        surprisals = {}
        for feature in FEATURES:
            counts = Counter()
            for row in rows:
                counts[row[feature]] += row.txn_count
            surprisals[feature] = {
                v: math.log((txn_count + 1) / (n + 1)) for v, n in counts.items()
            }
            surprisals[feature][None] = 0.0

        scores = [
            (sum(surprisals[f][row[f]] for f in FEATURES), row.txn_count)
            for row in rows
        ]
        threshold, cumulative_count = 0.0, 0
        for threshold, count in sorted(scores, reverse=True):
            cumulative_count += count
            if cumulative_count > contamination * txn_count:
                break
        return cls(surprisals, math.log(txn_count + 1), threshold)

    def surprise(self, feature: str) -> Column:
        cases = [
            when(col(feature).eqNullSafe(v), s)
            for v, s in self.surprises[feature].items()
        ]
        return coalesce(*cases, lit(self.unseen))


def train_anomaly_model(history: Tables, path: str) -> Table:
    """Count historical transactions per combination of feature values and save the counts."""
    history_df = history["transactions"].select(
        *_PAYEE_PAIR, "device_id", "amount", "ts"
    )
    features_df = _extract_features(history_df, history, batch=None)
    counts_table = Table(features_df.sparkSession, path, MODEL_SCHEMA)
    counts_table.write(
        features_df.groupBy(*FEATURES).agg(F.count("*").alias("txn_count"))
    )
    return counts_table


def rank_anomalies(
    batch: Tables, history: Tables, model: AnomalyModel, policy: Policy = Policy()
) -> DataFrame:
    """Return each incoming transaction that has no alert, with its `score` and 1-based `rank`.

    `is_flagged` marks scores above the model's threshold, and `reason` names the feature with the
    highest surprisal. Senders with little or no history fall back to the global baseline.
    """
    unalerted_df = batch["transactions"].join(
        audit(batch, history, policy), "seq", "left_anti"
    )
    surprisals = {feature: model.surprise(feature) for feature in FEATURES}
    reasons = [
        struct(
            surprisal.alias("surprise"), expr(f"'{feature}: ' || {feature} AS reason")
        )
        for feature, surprisal in surprisals.items()
    ]
    unalerted_df = snapshot(unalerted_df)
    scored_df = _extract_features(
        unalerted_df, history, fill_missing_tables(batch)
    ).select(
        "delivered.*",
        sum(surprisals.values()).alias("score"),
        greatest(*reasons)["reason"].alias("reason"),
    )
    ranked_df = with_running_totals(
        scored_df.withColumns({"everyone": lit(0), "lack": -col("score")}),
        ["everyone"],
        ["lack", "seq"],
        sums={"rank": lit(1)},
        sized_by=unalerted_df.withColumn("everyone", lit(0)),
    )
    return ranked_df.drop("everyone", "lack").withColumn(
        "is_flagged", col("score") > model.threshold
    )


def with_takeover_flag(transactions: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add `takeover_like`: an amount above the sender's maximum, to a new payee on a new device.

    The flag is used to evaluate rankings and is not a model input. Payee and device history is
    joined only for rows that exceed the sender's historical maximum.
    """
    max_amounts_df = history_df.groupBy("from_account_id").agg(
        F.max("amount").alias("largest")
    )
    joined_df = lookup_join(transactions, max_amounts_df, ["from_account_id"])
    has_keys = "to_account_id IS NOT NULL AND device_id IS NOT NULL"
    is_candidate = expr(f"(amount > largest AND {has_keys}) IS TRUE")
    candidates_df = joined_df.filter(is_candidate)
    for name, keys in {"payee_uses": _PAYEE_PAIR, "device_uses": _DEVICE_PAIR}.items():
        candidates_df = lookup_join(
            candidates_df, history_df.groupBy(*keys).agg(F.count("*").alias(name)), keys
        )
    branches = [
        (candidates_df, "payee_uses IS NULL AND device_uses IS NULL"),
        (joined_df.filter(~is_candidate), "false"),
    ]
    return union_all(
        df.selectExpr(*transactions.columns, f"{flag_sql} AS takeover_like")
        for df, flag_sql in branches
    )


def _extract_features(
    transactions: DataFrame, history: Tables, batch: Tables | None
) -> DataFrame:
    """Compute features for batch transactions, or leave-one-out features for historical ones.

    The input columns are kept in the `delivered` struct. Rows are shuffled three times, and each
    feature is computed as early as possible so its inputs can be pruned from later shuffles.
    """

    def get_combined_table(name: str) -> DataFrame:
        return union_all([history[name], batch[name]]) if batch else history[name]

    def resolve_owners(name: str, key: str) -> DataFrame:
        """Return the stored owner per key, falling back to the earliest one in the batch."""
        order = struct("seq") if batch else lit(0)
        return get_combined_table(name).groupBy(key).agg(min_by("customer_id", order))

    def with_features(df: DataFrame, *features: str) -> DataFrame:
        return df.withColumns(
            {f"_{feature}": expr(FEATURES[feature]) for feature in features}
        )

    history_df = history["transactions"]
    leave_one_out = batch is None
    failed_logins = (
        get_combined_table("auth_logs")
        .filter("auth_status = 'FAIL'")
        .select("device_id", "ts")
    )
    account_owners = resolve_owners("accounts", "account_id").toDF(
        "from_account_id", "account_owner"
    )
    device_owners = resolve_owners("devices", "device_id").toDF(
        "device_id", "device_owner"
    )
    payee_counts = history_df.groupBy(*_PAYEE_PAIR).agg(
        expr(f"count(*) - {int(leave_one_out)} AS payee_uses")
    )

    amount_sql = _standardized_amount_sql(history_df)
    sender_stats = _aggregate_sender_moments(history_df, amount_sql).join(
        account_owners, "from_account_id", "full"
    )
    pairs_df = lookup_join(
        _count_device_uses(transactions, history_df, leave_one_out),
        device_owners,
        ["device_id"],
    )
    pairs_df = lookup_join(pairs_df, sender_stats, ["from_account_id"])

    df = with_features(
        asof_join(transactions, failed_logins, ["device_id"], "ts"), "time", "logins"
    )
    df = _with_z_score(
        lookup_join(df, pairs_df, _DEVICE_PAIR, match_nulls=True),
        amount_sql,
        leave_one_out,
    )
    df = with_features(
        lookup_join(with_features(df, "amount", "device"), payee_counts, _PAYEE_PAIR),
        "payee",
    )
    feature_cols = [col(f"_{feature}").alias(feature) for feature in FEATURES]
    return df.select(struct(*transactions.columns).alias("delivered"), *feature_cols)


def _count_device_uses(
    transactions: DataFrame, history_df: DataFrame, leave_one_out: bool
) -> DataFrame:
    """Return `device_uses` for each sender-device pair in `transactions`, including null keys."""
    usage_df = history_df.selectExpr(
        *_DEVICE_PAIR, "1 AS uses", f"{leave_one_out} AS is_asked"
    )
    if not leave_one_out:
        usage_df = usage_df.union(transactions.selectExpr(*_DEVICE_PAIR, "0", "true"))
    has_keys = "from_account_id IS NOT NULL AND device_id IS NOT NULL"
    device_uses = expr(
        f"if({has_keys}, sum(uses) - {int(leave_one_out)}, NULL) AS device_uses"
    )
    pairs_df = usage_df.groupBy(*_DEVICE_PAIR).agg(
        device_uses, expr("any(is_asked) AS is_asked")
    )
    return pairs_df.filter("is_asked").drop("is_asked")


def _standardized_amount_sql(history_df: DataFrame) -> str:
    """Build a SQL expression that standardises the log amount against all historical transactions."""
    log_amounts_df = history_df.filter("amount > 0").selectExpr("ln(amount) AS size")
    mean, stddev = log_amounts_df.agg(avg("size"), stddev_pop("size")).first()
    return f"((ln(amount) - {mean or 0.0}D) / {stddev or 1.0}D)"


def _moment_expressions(amount_sql: str) -> dict[str, str]:
    names = ["history_count", "sum", "squares"]
    return {
        name: f"if(amount > 0, pow({amount_sql}, {n}), 0)"
        for n, name in enumerate(names)
    }


def _aggregate_sender_moments(history_df: DataFrame, amount_sql: str) -> DataFrame:
    sums = [
        expr(f"sum({moment}) AS {name}")
        for name, moment in _moment_expressions(amount_sql).items()
    ]
    return history_df.groupBy("from_account_id").agg(*sums)


def _with_z_score(df: DataFrame, amount_sql: str, leave_one_out: bool) -> DataFrame:
    """Derive `history_count` and the amount's smoothed `z_score` from the sender's moments."""
    adjusted_moments = {
        name: expr(f"coalesce({name} - {int(leave_one_out)} * {moment}, 0)")
        for name, moment in _moment_expressions(amount_sql).items()
    }
    weight = f"(history_count + {_PRIOR_PAYMENTS})"
    stddev = f"sqrt((squares + {_PRIOR_PAYMENTS}) / {weight} - pow(sum / {weight}, 2))"
    z_score = expr(f"({amount_sql} - sum / {weight}) / {stddev}")
    return (
        df.withColumns(adjusted_moments)
        .withColumn("z_score", z_score)
        .drop("sum", "squares")
    )
