"""Tests for the referential integrity, distributions and reproducibility of synthetic batches."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import pytest

from ledgerwatch.schema import STAGED_SPECS, SPECS_BY_NAME
from ledgerwatch.synthetic import batch as synthetic
from ledgerwatch.synthetic.batch import Recipe, generate
from ledgerwatch.synthetic.draws import RandomSampler, IdGenerator
from ledgerwatch.synthetic.queries import generate_batch
from tests.support import read_rows

BATCH_CONFIG = Recipe.for_customers(3001, seed=7)


def collect_generated_tables(spark, config):
    return {name: sorted(df.collect()) for name, df in generate(spark, config).items()}


@pytest.fixture(scope="module")
def made(spark):
    return collect_generated_tables(spark, BATCH_CONFIG)


def assert_proportion(count, total, probability):
    assert abs(count / total - probability) <= 4 * math.sqrt(
        probability * (1 - probability) / total
    )


def assert_referential_integrity(tables):
    account_holders = defaultdict(set)
    device_keys = {(r.customer_id, r.device_id) for r in tables["devices"]}
    for row in tables["accounts"]:
        account_holders[row.account_id].add(row.customer_id)
    customer_ids = {row.customer_id for row in tables["customers"]}
    assert (
        {row.customer_id for row in tables["accounts"]}
        == customer_ids
        == {c for c, _ in device_keys}
    )
    assert {
        (row.customer_id, row.device_id) for row in tables["auth_logs"]
    } <= device_keys
    for row in tables["transactions"]:
        assert (
            row.from_account_id != row.to_account_id
            and account_holders[row.to_account_id]
        )
        assert any(
            (holder, row.device_id) in device_keys
            for holder in account_holders[row.from_account_id]
        )


def test_tables_have_complete_rows_consecutive_seq_and_valid_foreign_keys(made):
    for spec in STAGED_SPECS:
        rows = made[spec.name]
        assert list(rows[0].asDict()) == ["seq", *spec.columns]
        assert [row.seq for row in rows] == list(range(len(rows)))
        assert not any(None in tuple(row) for row in rows)
    assert (len(made["transactions"]), len(made["auth_logs"])) == (15_005, 9003)
    assert_referential_integrity(made)


@pytest.mark.parametrize("table", synthetic.ID_RULES)
def test_ids_are_reused_at_configured_rate(made, table):
    reuse_percent, low, high = synthetic.ID_RULES[table]
    id_counts = Counter(row[SPECS_BY_NAME[table].id] for row in made[table])

    assert_proportion(
        id_counts.total() - len(id_counts), id_counts.total(), reuse_percent / 100
    )
    assert (
        low <= min(id_counts)
        and max(id_counts) <= high
        and max(id_counts.values()) < 20
    )


@pytest.mark.parametrize("table", ["devices", "accounts"])
def test_customer_row_has_one_to_three_child_rows(made, table):
    rows_per_id = Counter(row.customer_id for row in made["customers"])
    child_counts = Counter(row.customer_id for row in made[table])
    histogram = Counter(
        child_counts[customer_id]
        for customer_id in rows_per_id
        if rows_per_id[customer_id] == 1
    )

    assert set(histogram) == {1, 2, 3}
    for count in histogram.values():
        assert_proportion(count, histogram.total(), 1 / 3)


def test_values_follow_expected_distributions(made):
    customers = made["customers"]
    transactions = made["transactions"]
    amounts = [float(row.amount) / 1e6 for row in transactions]

    assert all(re.fullmatch(r"[0-9]{12}", row.national_id) for row in customers)
    assert all(re.fullmatch(r"[0-9A-Za-z]{12}", row.password_hash) for row in customers)
    assert not any("\n" in row.address for row in customers)
    assert (
        len({r.username for r in customers})
        == len({r.national_id for r in customers})
        == 3001
    )
    assert 20 <= min(amounts) and max(amounts) <= 100 and abs(mean(amounts) - 60) < 0.8
    assert all(
        timedelta(0) <= BATCH_CONFIG.as_of - row.ts < timedelta(10)
        for row in transactions
    )
    assert_proportion(
        sum(row.is_verified for row in made["devices"]), len(made["devices"]), 0.5
    )
    assert_proportion(
        sum(row.auth_method == "OTP" for row in made["auth_logs"]), 9003, 1 / 3
    )


def test_rows_depend_on_seed_not_partitioning(spark, made):
    session = spark.newSession()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    other_seed_rows = synthetic.customers(
        spark, Recipe.for_customers(3001, seed=8)
    ).collect()

    assert collect_generated_tables(session, BATCH_CONFIG) == made
    assert (
        len(
            {r.customer_id for r in other_seed_rows}
            & {r.customer_id for r in made["customers"]}
        )
        < 100
    )


def test_minimal_batches_require_two_account_ids_for_transactions(spark):
    assert not any(collect_generated_tables(spark, Recipe(0, 5, 5)).values())
    counts = set()
    for seed in range(4):
        tables = collect_generated_tables(spark, Recipe.for_customers(1, seed=seed))
        assert_referential_integrity(tables)
        account_ids = {row.account_id for row in tables["accounts"]}
        counts.add((len(account_ids) > 1, len(tables["transactions"])))
    assert counts == {(True, 5), (False, 0)}


def test_id_reuse_does_not_cause_key_skew_in_large_batch(spark):
    id_generator = IdGenerator(
        RandomSampler(1, "logins"), reuse_percent=60, low=1, high=9, max_rows=2_000_000
    )
    origins_df = spark.range(id_generator.max_rows).selectExpr(
        id_generator.origin("id")
    )

    assert (
        origins_df.toDF("origin")
        .groupBy("origin")
        .count()
        .filter("count > 150")
        .isEmpty()
    )


def test_generate_batch_matches_stored_customer_count(spark, sample_dir):
    batch_df = generate_batch(spark, sample_dir)

    foreign_keys = ["customer_id", "from_account_id", "to_account_id", "device_id"]
    assert batch_df.columns == [
        "table_name",
        "seq",
        "id",
        "national_id",
        *foreign_keys,
        "amount",
    ]
    customers_df = batch_df.filter("table_name = 'customers'")
    assert customers_df.count() == len(read_rows(sample_dir, "stored_customers"))
