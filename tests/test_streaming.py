"""Test that streaming results are unaffected by micro-batch boundaries or crashes after each batch."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerwatch.risk import sql as risk_sql
from ledgerwatch.session import get_shuffle_partitions
from ledgerwatch.sources.datasets import INBOX_SCHEMA, read_dataset, read_staged
from ledgerwatch.streaming import sql
from ledgerwatch.streaming.alerts import DailyLimitAlerts, TransactionAlerts
from ledgerwatch.streaming.feeds import (
    MICRO_BATCHES_PER_COMPACTION,
    STATE_PARTITIONS,
    split_into_micro_batches,
    replay,
)
from ledgerwatch.streaming.ingest import FileIngest, TransactionDeduplicator
from ledgerwatch.streaming.monitors import (
    HourlySuccessRates,
    LiveTimeline,
    RecentLogins,
)
from ledgerwatch.streaming.queries import stream_daily_runs
from tests import brute_force
from tests.support import (
    to_multiset,
    make_df,
    read_state,
    recorded_writes,
    count_parquet_rows,
    collect_multiset,
    run_sql,
    make_staged_tables,
    make_stored_tables,
)


def replay_with_crashes(make_job, path, *tables, **replay_kwargs):
    """Run a new job per micro-batch, delete its commit to simulate a crash, then restart it."""

    def run_twice(*streams):
        make_job(str(path)).run(*streams)
        commits_dir = Path(path, "checkpoint", "commits")
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        make_job(str(path)).run(*streams)
        assert (commits_dir / str(last_batch_id)).exists()

    replay(run_twice, *tables, count=2, **replay_kwargs)
    return make_job(str(path))


def assert_matches_sql(result_df, data_dir, query):
    expected = run_sql(data_dir, query)
    assert expected.num_rows
    assert collect_multiset(result_df, *expected.column_names) == to_multiset(
        expected.to_pylist()
    )


def test_micro_batches_are_consecutive_and_preserve_all_rows(spark):
    seq_values = [-(2**63), -5, 0, 2**62 + 1, 2**62 + 2, 2**63 - 2, 2**63 - 1]

    micro_batches = split_into_micro_batches(
        make_df(spark, zip(seq_values), "seq bigint"), "seq", 7
    )

    assert [
        seq for batch_df in micro_batches for (seq,) in sorted(batch_df.collect())
    ] == seq_values


def test_transaction_deduplication(spark, odd_dir, tmp_path):
    batch, history = read_dataset(spark, odd_dir)
    staged_df = batch["transactions"]
    stored_df = history["transactions"]

    job = replay_with_crashes(
        lambda path: TransactionDeduplicator(stored_df, path), tmp_path, staged_df
    )

    accepted_df = job.accepted.read()
    rejected_df = job.quarantine.read()
    assert_matches_sql(accepted_df, odd_dir, sql.UNIQUE_TRANSACTIONS)
    assert collect_multiset(accepted_df, "seq") + collect_multiset(
        rejected_df, "seq"
    ) == collect_multiset(staged_df, "seq")


def test_transaction_alerts(spark, odd_dir, tmp_path):
    batch, history = read_dataset(spark, odd_dir)

    job = replay_with_crashes(
        lambda path: TransactionAlerts(batch, history, path),
        tmp_path,
        batch["transactions"],
    )

    assert_matches_sql(job.read(), odd_dir, risk_sql.SINGLE_TRANSACTION_ALERTS)


def test_daily_limit_alerts(spark, odd_dir, tmp_path):
    batch, history = read_dataset(spark, odd_dir)

    job = replay_with_crashes(
        lambda path: DailyLimitAlerts(batch, history, path),
        tmp_path,
        batch["transactions"],
    )

    assert_matches_sql(job.alerts.read(), odd_dir, risk_sql.DAILY_LIMIT_TOTALS)


def test_live_timeline(spark, odd_dir, tmp_path):
    batch, history = read_dataset(spark, odd_dir)
    staged_df = batch["transactions"]
    stored_df = history["transactions"]

    job = replay_with_crashes(
        lambda path: LiveTimeline(stored_df, path), tmp_path, staged_df
    )

    assert_matches_sql(job.table.read(), odd_dir, sql.LIVE_TIMELINE)


def test_hourly_success_rates(spark, odd_dir, tmp_path):
    logins_df = read_staged(spark, odd_dir)["auth_logs"]

    job = replay_with_crashes(
        lambda path: HourlySuccessRates(spark, path), tmp_path, logins_df
    )

    assert_matches_sql(job.table.read(), odd_dir, sql.HOURLY_SUCCESS_RATES)


def test_recent_logins(spark, odd_dir, tmp_path):
    batch = read_staged(spark, odd_dir)

    job = replay_with_crashes(
        lambda path: RecentLogins(spark, path),
        tmp_path,
        batch["transactions"],
        batch["auth_logs"],
    )

    assert_matches_sql(job.read(), odd_dir, sql.RECENT_LOGINS)


def test_late_arriving_login_updates_transaction_across_week_boundary(spark, tmp_path):
    monday = datetime(2025, 3, 3, 0, 5)
    sunday = datetime(2025, 3, 2, 23, 50)
    schema = "seq bigint, transaction_id bigint, device_id bigint, ts timestamp_ntz"
    job = RecentLogins(spark, str(tmp_path))

    job.take(make_df(spark, [(1, 1, 7, monday)], schema), 0)
    assert collect_multiset(job.read(), "seq", "last_login_at") == to_multiset(
        [(1, None)]
    )
    job.take(make_df(spark, [(None, None, 7, sunday)], schema), 1)
    assert collect_multiset(job.read(), "seq", "last_login_at") == to_multiset(
        [(1, sunday)]
    )
    job.take(make_df(spark, [(2, 2, 7, monday)], schema), 2)
    assert collect_multiset(job.read(), "seq", "last_login_at") == to_multiset(
        [(1, sunday), (2, sunday)]
    )


def test_micro_batch_writes_only_new_results_and_corrections(spark, tmp_path):
    schema = "seq bigint, transaction_id bigint, device_id bigint, ts timestamp_ntz"
    noon = datetime(2025, 3, 3, 12)
    sentinel_ts = datetime(1, 1, 1)
    job = RecentLogins(spark, str(tmp_path))

    transactions = [(n, n, n, noon) for n in range(1, 100)]
    job.take(make_df(spark, [*transactions, (0, 0, 1, sentinel_ts)], schema), 0)
    job.take(
        make_df(spark, [(100, 1, 1, noon), (None, None, 1, sentinel_ts)], schema), 1
    )

    assert (
        count_parquet_rows(job.answers.path),
        count_parquet_rows(job.corrections.path),
    ) == (101, 1)
    assert collect_multiset(job.read().filter("has_login"), "seq") == to_multiset(
        [(0,)]
    )


def test_micro_batch_broadcasts_bloom_filter_once(spark, tmp_path):
    schema = "seq bigint, transaction_id bigint, device_id bigint, ts timestamp_ntz"
    noon = datetime(2025, 3, 3, 12)
    job = RecentLogins(spark, str(tmp_path))
    job.take(make_df(spark, [(1, 1, 7, noon), (None, None, 8, noon)], schema), 0)

    with recorded_writes() as plans:
        job.take(make_df(spark, [(2, 2, 8, noon), (None, None, 7, noon)], schema), 1)

    assert "".join(plans).count("FileScan parquet [word#") == 1
    assert collect_multiset(job.read(), "seq", "last_login_at") == to_multiset(
        [(1, noon), (2, noon)]
    )


def test_daily_limit_alerts_prune_date_partitions_and_reuse_state(spark, tmp_path):
    monday = datetime(2025, 3, 3, 12)
    tuesday = datetime(2025, 3, 4, 12)
    transactions = [
        (1, 1, 2, 1, None, Decimal(12_000_000), day) for day in (monday, tuesday)
    ]
    batch = make_staged_tables(
        spark, accounts=[(1, 1)], auth_logs=[], transactions=transactions
    )
    initial_job = DailyLimitAlerts(
        batch, make_stored_tables(spark, transactions=transactions), str(tmp_path)
    )
    initial_job.take(batch["transactions"], 0)
    initial_job.take(batch["transactions"], MICRO_BATCHES_PER_COMPACTION)
    assert (tmp_path / "totals" / "merged").exists() and (
        tmp_path / "alerts" / "merged"
    ).exists()
    # Corrupt Monday's partition so that any attempt to read it fails.
    for file in tmp_path.rglob("txn_date=2025-03-03/part-*"):
        file.write_text("not Parquet")

    restarted_job = DailyLimitAlerts(batch, make_stored_tables(spark), str(tmp_path))
    restarted_job.take(
        batch["transactions"].filter("seq = 1"), MICRO_BATCHES_PER_COMPACTION + 1
    )

    alerts_df = restarted_job.alerts.read().filter("seq = 1")
    assert collect_multiset(alerts_df, "daily_total") == to_multiset(
        (n * 12_000_000,) for n in (2, 3, 4)
    )


def test_streaming_aggregation_preserves_caller_session_config(
    spark, odd_dir, tmp_path
):
    class HourlySuccessRatesSpy(HourlySuccessRates):
        def take(self, batch_df, batch_id):
            partition_counts.extend(
                get_shuffle_partitions(session)
                for session in (spark, batch_df.sparkSession)
            )
            super().take(batch_df, batch_id)

    partition_counts = []
    replay(
        HourlySuccessRatesSpy(spark, str(tmp_path)).run,
        read_staged(spark, odd_dir)["auth_logs"],
        count=1,
    )

    assert partition_counts == [8, STATE_PARTITIONS]


def test_file_ingest_quarantines_unreadable_files(spark, tmp_path):
    # The second file is intentionally truncated.
    files = [
        (1, 1, "devices.json", None, "[{}, {}]"),
        (2, 1, "accounts.json", None, "[{"),
    ]
    inbox_df = make_df(spark, files, INBOX_SCHEMA)

    job = replay_with_crashes(
        lambda path: FileIngest(spark, path), tmp_path, inbox_df, order="file_id"
    )

    assert collect_multiset(job.report(), "file_id", "staged_rows") == to_multiset(
        [(1, 2), (2, 0)]
    )
    assert ("UNREADABLE", "[{") in collect_multiset(
        job.files.read(), "status", "content"
    )


def simulate_daily_deliveries(data_dir):
    """Simulate a dataset's daily loads and return the reports, orphan rows and final history."""
    staged = read_state(data_dir, "staged")
    history = read_state(data_dir, "stored")
    reports = []
    orphans = {name: [] for name in staged}
    for run_date in sorted(
        {row["run_date"] for rows in staged.values() for row in rows}
    ):
        batch = {
            name: [r for r in staged[name] if r["run_date"] == run_date]
            for name in staged
        }
        for name, rows in brute_force.validate_batch(
            batch, history, check_limits=True
        ).items():
            orphans[name] += [row for row in rows if row["verdict"] == "ORPHAN"]
        for name, loaded in brute_force.simulate_daily_run(batch, history).items():
            history[name] += loaded
            staged_count = len(batch.get(name, []))
            rejected_count = staged_count - len(loaded) if name in batch else 0
            reports.append(
                (
                    run_date,
                    name,
                    staged_count,
                    rejected_count,
                    len(loaded),
                    len(history[name]),
                )
            )
    return reports, orphans, history


@pytest.mark.parametrize("case", [("spark", "odd_dir", stream_daily_runs)])
def test_daily_batches_are_processed_against_cumulative_history(
    odd_dir, outcomes, case
):
    assert to_multiset(outcomes[case].result()[0].to_pylist()) == to_multiset(
        simulate_daily_deliveries(odd_dir)[0]
    )
