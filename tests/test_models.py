"""Tests that evaluate the models on holdout data and synthetic cases."""

import re
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal
from io import StringIO

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from ledgerwatch.models import anomalies, likelihood, queries, segments
from ledgerwatch.risk import sql as risk_sql
from ledgerwatch.session import clone_session
from ledgerwatch.sources.datasets import read_dataset, read_stored
from tests.support import (
    to_multiset,
    read_rows,
    collect_multiset,
    run_sql,
    make_staged_tables,
    make_stored_tables,
)


def area_under_curve(labels, scores):
    positives = labels.sum()
    rank_sum = pd.Series(scores).rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_alert_model_outperforms_amount_and_base_rate_baselines_on_holdout(
    spark, larger_dir
):
    alerted_ids = {
        row["transaction_id"] for row in read_rows(larger_dir, "stored_alerts")
    }
    rows = [row for row in read_rows(larger_dir, "stored_transactions") if row["ts"]]
    holdout_start = max(row["ts"].date() for row in rows) - timedelta(days=13)
    holdout_amounts = {
        r["transaction_id"]: r["amount"] or 0
        for r in rows
        if r["ts"].date() >= holdout_start
    }
    train_labels = [
        r["transaction_id"] in alerted_ids
        for r in rows
        if r["ts"].date() < holdout_start
    ]

    ids, labels, scores = zip(
        *queries.alert_likelihood_model(spark, larger_dir).collect()
    )

    labels = np.array(labels)
    scores = np.array(scores)
    assert sorted(ids) == sorted(holdout_amounts) and list(labels) == [
        txn_id in alerted_ids for txn_id in ids
    ]
    baseline_auc = area_under_curve(
        labels, [float(holdout_amounts[txn_id]) for txn_id in ids]
    )
    assert area_under_curve(labels, scores) > baseline_auc + 0.1
    assert np.mean((scores - labels) ** 2) < 0.7 * np.mean(
        (np.mean(train_labels) - labels) ** 2
    )


def test_holdout_labels_do_not_leak_into_scores(spark, odd_dir, tmp_path):
    history = dict(read_stored(spark, odd_dir))
    shifted_ts = expr("ts - INTERVAL 1 DAY * (transaction_id % 30)")
    history["transactions"] = history["transactions"].withColumn("ts", shifted_ts)
    scored_df = likelihood.train_and_score_holdout(history, str(tmp_path / "all"))

    history["alerts"] = history["alerts"].join(scored_df, "transaction_id", "left_anti")
    masked_df = likelihood.train_and_score_holdout(history, str(tmp_path / "blind"))

    assert (1,) in collect_multiset(scored_df, "label") and (
        1,
    ) not in collect_multiset(masked_df, "label")
    scores = dict(scored_df.drop("label").collect())
    assert scores == pytest.approx(dict(masked_df.drop("label").collect()))
    assert all(0 <= score <= 1 for score in scores.values())


def test_alert_model_returns_neutral_score_without_training_data(spark, odd_dir):
    assert set(
        collect_multiset(queries.alert_likelihood_model(spark, odd_dir), "score")
    ) == {(0.5,)}


@pytest.mark.parametrize("dataset", ["odd_dir", "sample_dir", "larger_dir"])
def test_customers_are_assigned_to_nearest_centroid(request, spark, dataset):
    dataset_dir = request.getfixturevalue(dataset)

    results = queries.customer_segments(spark, dataset_dir).collect()

    labels = np.array([row.segment for row in results])
    features = np.log1p(
        np.maximum(np.array([row[1:4] for row in results], dtype=float), 0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert len(results) == len(read_rows(dataset_dir, "stored_customers")) and set(
        labels
    ) == {0, 1, 2, 3}
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(4)]
    )
    nearest_labels = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert np.mean(nearest_labels == labels) >= 0.98


@pytest.mark.parametrize(
    "balances", [[], [5, 5], [-1, 0, 9], [1] * 200 + [2, 3, 10**9]]
)
def test_low_cardinality_input_gets_one_segment_per_distinct_point(spark, balances):
    accounts = [(n, n, None, balance) for n, balance in enumerate(balances)]
    history = make_stored_tables(
        spark, customers=[row[:1] for row in accounts], accounts=accounts
    )

    results = segments.segment_customers(history).collect()

    assignments = {(max(row.total_balance, 0), row.segment) for row in results}
    assert len(assignments) == len({max(balance, 0) for balance in balances})
    assert len(assignments) == len({segment for _, segment in assignments})


def test_account_takeover_ranks_high_regardless_of_history_length(spark, tmp_path):
    def make_payment(sender, amount, payee=99, device=None, hour=12, day=60):
        ts = datetime(2025, 1, 1, hour) + timedelta(day)
        return (None, sender, payee, device or sender, "PAYMENT", Decimal(amount), ts)

    payment_counts = {1: 50, 2: 9, 3: 1, 4: 0}
    history = make_stored_tables(
        spark,
        accounts=[(sender, sender) for sender in payment_counts],
        devices=[(device, device, None, None, True) for device in (*payment_counts, 5)],
        transactions=[
            make_payment(sender, 1000 + 10 * day, day=day)
            for sender, count in payment_counts.items()
            for day in range(count)
        ],
    )
    takeovers = [
        make_payment(sender, 9_000_000, payee=9, device=5) for sender in payment_counts
    ]
    night_payment = make_payment(1, 1200, hour=3)
    typical_payment = make_payment(1, 1200)
    over_limit_payment = make_payment(1, 11_000_000, day=61)
    null_payment = (None,)
    batch = make_staged_tables(
        spark,
        transactions=[
            *takeovers,
            night_payment,
            typical_payment,
            over_limit_payment,
            null_payment,
        ],
        auth_logs=[],
    )

    model = anomalies.AnomalyModel.load(
        anomalies.train_anomaly_model(history, str(tmp_path))
    )
    ranked_rows = (
        anomalies.rank_anomalies(batch, history, model).orderBy("rank").collect()
    )

    assert [(row.rank, row.seq) for row in ranked_rows] == list(
        enumerate([0, 1, 2, 3, 4, 5, 7], 1)
    )
    assert (
        all(row.is_flagged for row in ranked_rows[:4]) and not ranked_rows[5].is_flagged
    )
    assert ranked_rows[4].reason == "time: from 03:00"


def test_ranks_all_unalerted_transactions_with_anomalies_first(spark, larger_dir):
    alerted_seqs = set(run_sql(larger_dir, risk_sql.ALERTS)["seq"].to_pylist())
    indicators_sql = """
        SELECT seq, coalesce(hour(ts) < 5, false) AS at_night, EXISTS (
            FROM staged_auth_logs l WHERE l.device_id = t.device_id AND auth_status = 'FAIL'
            AND l.ts BETWEEN t.ts - INTERVAL 15 MINUTES AND t.ts) AS after_failure
        FROM staged_transactions t
    """
    staged_pdf = run_sql(larger_dir, indicators_sql).to_pandas()

    ranked_pdf = (
        queries.transaction_anomaly_model(spark, larger_dir)
        .toPandas()
        .merge(staged_pdf)
    )

    assert sorted(ranked_pdf.seq) == sorted(set(staged_pdf.seq) - alerted_seqs)
    sorted_pdf = ranked_pdf.sort_values(["score", "seq"], ascending=[False, True])
    assert list(sorted_pdf["rank"]) == list(range(1, len(ranked_pdf) + 1))
    assert 0 < ranked_pdf.is_flagged.mean() < 0.05
    for indicator, min_auc in {
        "takeover_like": 0.9,
        "at_night": 0.6,
        "after_failure": 0.6,
    }.items():
        assert (
            area_under_curve(ranked_pdf[indicator].astype(int), ranked_pdf.score)
            >= min_auc
        )


def count_shuffles_with_column(df, column):
    """Count the shuffle exchanges in the physical plan whose input includes the column."""
    explain_output = StringIO()
    with redirect_stdout(explain_output):
        df.explain("formatted")
    return len(
        re.findall(rf"\) Exchange\nInput .*\b{column}#", explain_output.getvalue())
    )


def test_feature_extraction_shuffles_transactions_three_times(spark, odd_dir):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    batch, history = read_dataset(session, odd_dir)

    features_df = anomalies._extract_features(batch["transactions"], history, batch)

    assert count_shuffles_with_column(features_df, "transaction_id") == 3


def test_takeover_flag_requires_higher_amount_new_payee_and_new_device(spark):
    history_rows = [(1, 1, 2, 3, "", 10), (2, 5, 2, 3, "", None)]
    known_payee_or_device = [(1, 2, 9, 11), (1, 8, 3, 11)]
    null_payee_or_device = [(1, None, 9, 11), (1, 8, None, 11)]
    not_above_max = [(1, 8, 9, 10), (1, 8, 9, None), (5, 8, 9, 11), (None, 8, 9, 11)]
    rows = [
        (0, *ids, "", amount)
        for *ids, amount in [
            (1, 8, 9, 11),
            *known_payee_or_device,
            *null_payee_or_device,
            *not_above_max,
        ]
    ]
    batch = make_staged_tables(spark, transactions=rows)
    history = make_stored_tables(spark, transactions=history_rows)

    flagged_df = anomalies.with_takeover_flag(
        batch["transactions"], history["transactions"]
    )

    assert collect_multiset(flagged_df, "seq", "takeover_like") == to_multiset(
        (n, n == 0) for n in range(len(rows))
    )
