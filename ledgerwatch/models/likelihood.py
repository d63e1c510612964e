"""Alert probability model, trained on past alerts to prioritise the review queue."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, datediff, lit, to_date, upper

from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.risk.context import (
    aggregate_daily_spend,
    filter_successful_logins,
    with_device_status,
)
from ledgerwatch.risk.rules import Policy
from ledgerwatch.schema import Tables
from ledgerwatch.sources.scratch import snapshot

HOLDOUT_DAYS = 14

_SHARE_STEPS = 4


def train_and_score_holdout(
    history: Tables, model_path: str, policy: Policy = Policy()
) -> DataFrame:
    """Train on all but the last 14 days, save the model, and score the holdout period.

    Returns:
        `transaction_id`, `label` (1 if it has an alert) and `score` for the holdout period.
    """
    transactions = history["transactions"].filter("ts IS NOT NULL")
    latest_date = transactions.select(F.max(to_date("ts"))).first()[0]
    is_holdout = datediff(lit(latest_date).cast("date"), to_date("ts")) < HOLDOUT_DAYS

    train(
        build_labeled_examples(transactions.filter(~is_holdout), history, policy)
    ).save(model_path)
    model = LogisticRegressionModel.load(model_path)
    return score(
        build_labeled_examples(transactions.filter(is_holdout), history, policy), model
    )


def build_labeled_examples(
    transactions: DataFrame, history: Tables, policy: Policy = Policy()
) -> DataFrame:
    """Build each transaction's `label` and feature array `traits`. No feature is derived from alerts.

    Past alerts only loosely follow the current rules, so the features are based on the rules'
    inputs: the customer's typical authentication strength on the device, not their last login.
    """
    join_keys = ["customer_id", "device_id"]
    auth_method = upper("auth_method")
    auth_rates = (
        filter_successful_logins(history["auth_logs"])
        .groupBy(*join_keys)
        .agg(
            avg(auth_method.isin(*policy.high_value_methods).cast("int")).alias(
                "lifts_high_value"
            ),
            avg(auth_method.isin(*policy.daily_limit_methods).cast("int")).alias(
                "lifts_daily_limit"
            ),
        )
    )
    over_limit_days = (
        aggregate_daily_spend(transactions)
        .filter(f"total_amount > {policy.daily_limit}")
        .selectExpr("account_id AS from_account_id", "txn_date", "true AS is_busy_day")
    )
    account_owners = history["accounts"].selectExpr(
        "account_id AS from_account_id", "customer_id"
    )
    alerted_df = (
        history["alerts"].selectExpr("transaction_id", "true AS is_alerted").distinct()
    )

    df = transactions.withColumn("txn_date", to_date("ts"))
    df = lookup_join(
        lookup_join(df, account_owners, ["from_account_id"]), auth_rates, join_keys
    )
    df = with_device_status(df, history["devices"].filter("is_verified"))
    df = lookup_join(df, over_limit_days, ["from_account_id", "txn_date"])
    return lookup_join(df, alerted_df, ["transaction_id"]).selectExpr(
        "transaction_id",
        "int(is_alerted IS TRUE) AS label",
        f"CAST(array({', '.join(_feature_expressions(policy))}) AS array<double>) AS traits",
    )


def _feature_expressions(policy: Policy) -> list[str]:
    def weak_auth_rate(strong_rate_col: str) -> str:
        return f"(1 - rint(coalesce({strong_rate_col}, 0) * {_SHARE_STEPS}) / {_SHARE_STEPS})"

    is_high_value = f"int((amount > {policy.high_value_limit}) IS TRUE)"
    exceeds_daily_limit = f"int((amount > {policy.daily_limit}) IS TRUE)"
    is_unverified = "int(NOT device_verified)"
    return [
        is_high_value,
        is_unverified,
        f"{is_high_value} * {is_unverified}",
        f"{is_high_value} * {weak_auth_rate('lifts_high_value')}",
        weak_auth_rate("lifts_daily_limit"),
        f"{exceeds_daily_limit} * {weak_auth_rate('lifts_daily_limit')}",
        f"int(is_busy_day IS TRUE) * {weak_auth_rate('lifts_daily_limit')}",
        "int(customer_id IS NULL)",
    ]


def train(training_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the labelled examples.

    The features have low cardinality, so identical examples are aggregated in one pass and the
    optimiser iterates over a few hundred weighted rows. One all-zero placeholder per label keeps
    the model defined when the history is empty or has a single class.
    """
    weighted_df = training_df.groupBy("label", "traits").agg(count("*").alias("weight"))
    placeholders_df = training_df.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "int(id) AS label",
        f"array_repeat(0D, {len(_feature_expressions(Policy()))}) AS traits",
        "1L AS weight",
    )
    weighted_df = snapshot(weighted_df.unionByName(placeholders_df)).withColumn(
        "features", array_to_vector("traits")
    )
    return LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-4).fit(
        weighted_df
    )


def score(holdout_df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Score each example with its predicted alert probability."""
    predictions_df = model.transform(
        holdout_df.withColumn("features", array_to_vector("traits"))
    )
    alert_probability = vector_to_array("probability")[1]
    return predictions_df.select(
        "transaction_id", "label", alert_probability.alias("score")
    )
