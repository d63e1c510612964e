"""Metrics for the dashboard panels. Rows with a null grouping key are excluded."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, to_date, when
from pyspark.sql.types import NumericType

from ledgerwatch.functions.money import total
from ledgerwatch.operators.groups import value_counts
from ledgerwatch.operators.joins import lookup_join, union_with_table_name, union_all
from ledgerwatch.operators.quantiles import exact_quantiles
from ledgerwatch.schema import Tables
from ledgerwatch.sources.tables import empty_table

HISTOGRAM_BINS = 30
QUARTILES = {"q1": Decimal("0.25"), "median": Decimal("0.5"), "q3": Decimal("0.75")}

# Bands (lower bound inclusive) and target for the login success rate gauge, in percent.
GAUGE_BANDS = ((0, 50), (50, 80), (80, 100))
SUCCESS_RATE_TARGET = 90

METRICS_SCHEMA = "panel string, label string, measure string, value double"
_HISTOGRAM_SCHEMA = "bin int, bin_low double, bin_high double, txn_count bigint"


def row_counts(tables: Tables) -> DataFrame:
    """Return the row count of each table."""
    return union_with_table_name(
        {name: tables[name].selectExpr("count(*) AS row_count") for name in tables}
    )


def compute_device_count_distribution(devices: DataFrame) -> DataFrame:
    """Count customers by the number of devices they own."""
    customer_devices = devices.filter("customer_id IS NOT NULL")
    return (
        customer_devices.groupBy("customer_id")
        .agg(count("*").alias("device_count"))
        .groupBy("device_count")
        .agg(count("*").alias("customer_count"))
        .orderBy("device_count")
    )


def compute_verification_shares(devices: DataFrame) -> DataFrame:
    """Compute the count and share of verified and unverified devices, ignoring null flags."""
    status = (
        "CASE is_verified WHEN true THEN 'Verified' WHEN false THEN 'Not Verified' END"
    )
    return value_counts(
        devices.selectExpr(f"{status} AS status"), "status", "device_count"
    )


def compute_account_type_shares(accounts: DataFrame) -> DataFrame:
    """Compute the count and share of accounts per type, without normalizing type names."""
    return value_counts(accounts, "account_type", "account_count")


def count_auth_methods(auth_logs: DataFrame) -> DataFrame:
    """Count login attempts per method, including failures, without normalizing method names."""
    return value_counts(auth_logs, "auth_method", "attempt_count").drop("share")


def compute_balance_box_stats(accounts: DataFrame) -> DataFrame:
    """Compute balance box plot statistics per account type: quartiles, whiskers, outlier count."""
    return (
        _with_iqr_fences(accounts)
        .withColumn(
            "inside",
            expr("if(balance BETWEEN low_fence AND high_fence, balance, NULL)"),
        )
        .groupBy("account_type")
        .agg(
            count("*").alias("account_count"),
            *[F.max(name).cast("double").alias(name) for name in QUARTILES],
            F.min("inside").alias("lower_whisker"),
            F.max("inside").alias("upper_whisker"),
            expr("count_if(inside IS NULL) AS outlier_count"),
        )
    )


def find_balance_outliers(accounts: DataFrame) -> DataFrame:
    """Return accounts with a balance outside the IQR fences, and the fence each one crossed."""
    return (
        _with_iqr_fences(accounts)
        .filter("balance NOT BETWEEN low_fence AND high_fence")
        .selectExpr(
            "account_id",
            "account_type",
            "balance",
            "if(balance < low_fence, 'LOW', 'HIGH') AS side",
            "double(if(balance < low_fence, low_fence, high_fence)) AS fence",
        )
    )


def _with_iqr_fences(accounts: DataFrame) -> DataFrame:
    """Add each account type's balance quartiles and the fences 1.5 * IQR below Q1 and above Q3."""
    balances = accounts.select("account_id", "account_type", "balance").dropna()
    fences = exact_quantiles(
        balances, ["account_type"], "balance", QUARTILES
    ).selectExpr(
        "*", "q1 - 1.5 * (q3 - q1) AS low_fence", "q3 + 1.5 * (q3 - q1) AS high_fence"
    )
    return lookup_join(balances, fences, ["account_type"], "inner")


def compute_amount_histogram(
    transactions: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram from the minimum to the maximum amount, with empty bins.

    Binning uses integer cents, so an amount on a bin edge always falls in the upper bin. The last
    bin includes the maximum. If all amounts are equal, the result has a single bin.
    """
    cents = transactions.filter("amount IS NOT NULL").selectExpr(
        "bigint(amount * 100) AS cents"
    )
    low, high = cents.selectExpr("min(cents)", "max(cents)").first()
    if low is None:
        return empty_table(transactions.sparkSession, _HISTOGRAM_SCHEMA)
    if low == high:
        bins = 1

    def bin_edge_sql(edge_index: str) -> str:
        return f"({low}L * {bins} + {high - low}L * ({edge_index})) / {100 * bins}"

    bin_index_sql = f"(cents - {low}) * {bins} DIV {max(high - low, 1)}"
    binned = cents.selectExpr(f"least({bin_index_sql} + 1, {bins}) AS bin", "cents")
    all_bins = transactions.sparkSession.range(1, bins + 1, numPartitions=1).toDF("bin")
    counts = (
        union_all([binned, all_bins])
        .groupBy("bin")
        .agg(count("cents").alias("txn_count"))
    )
    return counts.selectExpr(
        "int(bin)",
        f"{bin_edge_sql('bin - 1')} AS bin_low",
        f"{bin_edge_sql('bin')} AS bin_high",
        "txn_count",
    )


def compute_daily_totals(transactions: DataFrame) -> DataFrame:
    """Compute the count and sum of non-null amounts per date. Supports streaming DataFrames."""
    return (
        transactions.filter("ts IS NOT NULL")
        .groupBy(to_date("ts").alias("txn_date"))
        .agg(count("amount").alias("txn_count"), total("amount").alias("total_amount"))
    )


def compute_success_rates(auth_logs: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the login success percentage per group, or 0 if there are no attempts.

    Supports streaming DataFrames.
    """
    rate_sql = "coalesce(try_divide(100 * success_count, attempt_count), 0)"
    return (
        auth_logs.groupBy(*group_cols)
        .agg(
            count("*").alias("attempt_count"),
            expr("count_if(auth_status = 'SUCCESS') AS success_count"),
        )
        .withColumn("success_rate", expr(rate_sql))
        .withColumn("meets_target", col("success_rate") >= SUCCESS_RATE_TARGET)
    )


def compute_success_gauge(auth_logs: DataFrame) -> DataFrame:
    """Compute the overall login success rate, its gauge band and whether it meets the target."""
    bands = [
        when(col("success_rate") >= low, f"{low}-{high}")
        for low, high in reversed(GAUGE_BANDS)
    ]
    band = coalesce(*bands).alias("band")
    return compute_success_rates(auth_logs).select(
        "attempt_count", "success_count", "success_rate", band, "meets_target"
    )


def build_dashboard_metrics(history: Tables) -> DataFrame:
    """Return all panel metrics in long format, keyed by `panel`, `label` and `measure`."""
    panels = {
        "table_counts": (row_counts(history), "table_name"),
        "devices_per_customer": (
            compute_device_count_distribution(history["devices"]),
            "device_count",
        ),
        "device_verification": (
            compute_verification_shares(history["devices"]),
            "status",
        ),
        "account_type_mix": (
            compute_account_type_shares(history["accounts"]),
            "account_type",
        ),
        "balance_box_stats": (
            compute_balance_box_stats(history["accounts"]),
            "account_type",
        ),
        "amount_histogram": (compute_amount_histogram(history["transactions"]), "bin"),
        "daily_transactions": (
            compute_daily_totals(history["transactions"]),
            "txn_date",
        ),
        "auth_method_usage": (count_auth_methods(history["auth_logs"]), "auth_method"),
        "auth_success_rate": (compute_success_gauge(history["auth_logs"]), "'all'"),
    }
    return union_all(
        _unpivot_panel_metrics(name, *panel) for name, panel in panels.items()
    )


def _unpivot_panel_metrics(
    panel_name: str, panel_df: DataFrame, label_expr: str
) -> DataFrame:
    numeric_columns = [
        f.name for f in panel_df.schema if isinstance(f.dataType, NumericType)
    ]
    measures = [
        f"double({column})" for column in numeric_columns if column != label_expr
    ]
    wide_df = panel_df.selectExpr(
        f"'{panel_name}' AS panel", f"string({label_expr}) AS label", *measures
    )
    return wide_df.unpivot(["panel", "label"], None, "measure", "value").filter(
        "value IS NOT NULL"
    )
