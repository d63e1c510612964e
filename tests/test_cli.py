"""End-to-end CLI tests, from batch generation to warehouse load."""

import uuid

from ledgerwatch.cli import main
from ledgerwatch.schema import STORED_SPECS
from ledgerwatch.sources.warehouse import Warehouse
from tests.support import collect_multiset


def run(command):
    assert main(command.split()) == 0


def test_individual_stages_with_jdbc_round_trip_match_daily_job(
    spark, tmp_path, capsys
):
    batch_dir = tmp_path / "delivery"
    validated_dir = tmp_path / "checked"
    audited_dir = tmp_path / "audited"
    daily_dir = tmp_path / "whole"
    stepwise_dir = tmp_path / "stepwise"
    imported_dir = tmp_path / "copied"
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"

    run(f"generate --output {batch_dir} --customers 30")
    run(f"daily --batch {batch_dir} --warehouse {daily_dir} --run-id monday")
    run(
        f"validate --batch {batch_dir} --warehouse {stepwise_dir} --output {validated_dir}"
    )
    run(
        f"audit --batch {validated_dir} --warehouse {stepwise_dir} --output {audited_dir}"
    )
    run(f"load --batch {audited_dir} --warehouse {stepwise_dir} --run-id monday")
    run(f"compact --warehouse {stepwise_dir}")
    run(f"export --warehouse {stepwise_dir} --url {url} --only-run monday")
    run(f"import-history --source {url} --warehouse {imported_dir}")

    for spec in STORED_SPECS:
        columns = [
            name for name in spec.columns if name not in ("alert_id", "created_at")
        ]
        expected = collect_multiset(
            Warehouse(spark, str(daily_dir)).read()[spec.name], *columns
        )
        assert expected
        assert (
            collect_multiset(
                Warehouse(spark, str(imported_dir)).read()[spec.name], *columns
            )
            == expected
        )

    query = "SELECT DISTINCT AlertLevel FROM RiskAlerts JOIN Transaction USING (TransactionID)"
    assert main(["sql", "--warehouse", str(daily_dir), "--query", query]) == 0
    assert "|HIGH" in capsys.readouterr().out


def test_command_fails_on_missing_batch_or_warehouse(spark, tmp_path):
    assert (
        main(f"dashboard --warehouse {tmp_path}/typo --output {tmp_path}/out".split())
        == 1
    )
    assert (
        main(f"daily --batch {tmp_path} --warehouse {tmp_path}/w --run-id r".split())
        == 1
    )
