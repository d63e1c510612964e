"""Tests for physical plan properties that timings on small datasets cannot reveal."""

import re

import pytest

from ledgerwatch.analytics import queries as analytics
from ledgerwatch.quality import queries as quality
from ledgerwatch.risk import queries as risk
from ledgerwatch.session import clone_session
from ledgerwatch.synthetic.batch import Recipe, generate
from tests.support import get_physical_plan, recorded_writes, write_dataset


def scanned_columns(query, spark, dataset_dir):
    """Return the columns scanned by a query or any of its writes, excluding internal columns."""
    with recorded_writes() as plans:
        plans.append(get_physical_plan(query(spark, dataset_dir)))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", "".join(plans))
    return {name for scan in scans for name in re.findall(r"\b([a-z]\w*)#", scan)}


@pytest.mark.parametrize(
    "query, columns",
    [
        (analytics.table_counts, ""),
        (analytics.daily_transactions, "amount ts"),
        (analytics.approx_active_accounts, "from_account_id device_id ts"),
        (risk.account_daily_spend, "from_account_id amount ts"),
        (quality.check_existing_customers, "seq customer_id national_id"),
        (
            quality.dedup_transactions,
            "seq transaction_id from_account_id to_account_id account_id device_id",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "columns"),
)
def test_scans_prune_unused_columns(spark, sample_dir, query, columns):
    assert scanned_columns(query, spark, sample_dir) == set(columns.split())


def test_high_value_filter_is_pushed_below_joins(spark, sample_dir):
    plan = get_physical_plan(risk.high_value_alerts(spark, sample_dir))

    assert re.search(r"Filter .*amount.* > 10000000.*\n.*FileScan", plan)


def test_ranking_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(analytics.top_alerted_customers(spark, sample_dir))

    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "query", [risk.enrich_transactions, risk.unverified_device_alerts]
)
def test_queries_use_skew_join_for_hot_account(spark, tmp_path, query):
    senders = [1 if n % 3 == 0 else n for n in range(1, 30_000)]
    tables = {
        "staged_transactions": [
            (n, None, n, sender, 2, sender) for n, sender in enumerate(senders)
        ],
        "stored_accounts": [(sender, sender) for sender in set(senders)],
    }
    dataset_dir = write_dataset(tmp_path, tables, row_group_size=2000)
    # Simulate a large input by scaling size thresholds down to the test data and disabling broadcast joins.
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }

    result_df = query(clone_session(spark, spark_conf), dataset_dir)

    assert len(result_df.collect()) == len(
        senders
    ) and "skew=true" in get_physical_plan(result_df)


def test_large_batch_is_generated_without_shuffle(spark):
    for df in generate(spark, Recipe.for_customers(10**11)).values():
        assert "Exchange" not in get_physical_plan(df)
        assert None not in tuple(df.first())
