"""Running totals used by the daily limit rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from ledgerwatch.functions.money import TOTAL_TYPE, cast_to_total, total
from ledgerwatch.operators.folds import running_fold
from ledgerwatch.operators.joins import lookup_join, union_all
from ledgerwatch.operators.running import with_running_totals
from ledgerwatch.risk.rules import Policy
from ledgerwatch.session import get_max_task_rows
from ledgerwatch.sources.scratch import (
    snapshot_with_count,
    snapshot,
    snapshot_by_partition,
)

_NON_ALERTING_AMOUNT = "if(is_quiet, amount, 0)"


def with_running_spend(
    transactions: DataFrame,
    policy: Policy,
    order_by: Sequence[str] = ("seq",),
    owned: DataFrame | None = None,
) -> DataFrame:
    """Add `running_count`, `running_amount` and `strong_auth_seen` per customer and day.

    Args:
        owned: The same transactions enriched with only the account owner, which makes them
            cheaper to count when estimating group sizes.
    """
    df = with_running_totals(
        transactions,
        ["customer_id", "txn_date"],
        order_by,
        sums={"running_count": lit(1), "running_amount": col("amount")},
        peaks={"strong_auth_seen": policy.lifts_daily_limit()},
        sized_by=owned,
    )
    return df.withColumn("running_amount", cast_to_total("running_amount"))


def with_daily_total(
    transactions: DataFrame, policy: Policy, owned: DataFrame | None = None
) -> DataFrame:
    """Add `daily_total`: the customer's running spend plus the sending account's stored spend."""
    df = with_running_spend(transactions, policy, owned=owned)
    return df.withColumn(
        "daily_total", cast_to_total(expr("running_amount + stored_spend"))
    )


def with_legacy_daily_total(transactions: DataFrame, policy: Policy) -> DataFrame:
    """Add `daily_total` and `strong_auth_seen` using the legacy calculation.

    The legacy total spans all of a customer's dates, and a non-alerting row (`is_quiet`) is
    double-counted in later totals. Whether a row alerts thus depends on which earlier rows did.

    Running totals resolve the rows that are certain to alert or follow strong authentication.
    The rest are materialized once, split per customer into task-sized chunks (`stretch`), and
    folded in order. Only one sum per customer is carried over from one chunk to the next.
    """
    df = with_running_totals(
        transactions,
        ["customer_id"],
        ["seq"],
        sums={
            "spent": col("amount"),
            "refunded": expr("least(amount, 0)"),
            "place": lit(1),
        },
        peaks={"strong_auth_seen": policy.lifts_daily_limit()},
    )
    df = df.withColumn("headroom", expr(f"{policy.daily_limit} - spent - stored_spend"))
    # A row is certain to alert if it exceeds the limit with all earlier refunds double-counted.
    is_unresolved = "NOT strong_auth_seen AND refunded - least(amount, 0) <= headroom"
    chunk_id = expr(
        f"if({is_unresolved}, (place - 1) div {get_max_task_rows(df.sparkSession)}, NULL)"
    )
    df = df.withColumn("stretch", chunk_id).drop("refunded", "place")
    df, remaining_row_count = snapshot_with_count(df, "stretch > 0")

    resolved_df = df.filter("stretch IS NULL").withColumn(
        "is_quiet", col("strong_auth_seen")
    )
    flagged_chunks = [
        _flag_non_alerting_rows(df.filter("stretch = 0").withColumn("carried", lit(0)))
    ]
    if remaining_row_count:
        flagged_chunks += _flag_remaining_chunks(
            df.filter("stretch > 0"), flagged_chunks[0]
        )
    sum_exprs = {"doubled": expr(_NON_ALERTING_AMOUNT)}
    df = with_running_totals(
        union_all([resolved_df, *flagged_chunks]),
        ["customer_id"],
        ["seq"],
        sums=sum_exprs,
    )
    daily_total = cast_to_total(
        expr(f"spent + stored_spend + doubled - {_NON_ALERTING_AMOUNT}")
    )
    return df.select(
        *transactions.columns, daily_total.alias("daily_total"), "strong_auth_seen"
    )


def _flag_non_alerting_rows(df: DataFrame) -> DataFrame:
    """Add `is_quiet` to one chunk of unresolved rows per customer, starting from `carried`."""

    def accumulate(acc: Column, row: Column) -> Column:
        non_alerting_amount = when(acc <= row.headroom, row.amount).otherwise(0)
        return (acc + non_alerting_amount).cast(TOTAL_TYPE)

    df = df.withColumn("carried", cast_to_total("carried"))
    folded_df = running_fold(df, ["customer_id"], "seq", "carried", accumulate)
    return snapshot(
        folded_df.withColumn("is_quiet", expr("carried <= headroom")).drop("carried")
    )


def _flag_remaining_chunks(df: DataFrame, first_chunk_df: DataFrame) -> list[DataFrame]:
    """Flag the remaining chunks sequentially, for the few customers with more than one chunk."""
    carry_exprs = ["customer_id", f"{_NON_ALERTING_AMOUNT} AS carried"]
    hot_keys_df = df.select("customer_id").distinct()
    carry_df = lookup_join(
        first_chunk_df.selectExpr(carry_exprs),
        hot_keys_df,
        ["customer_id"],
        "left_semi",
    )
    flagged_chunks = []
    for chunk_df in snapshot_by_partition(df, "stretch").values():
        sums_df = snapshot(
            carry_df.groupBy("customer_id").agg(total("carried").alias("carried"))
        )
        flagged_chunks.append(
            _flag_non_alerting_rows(lookup_join(chunk_df, sums_df, ["customer_id"]))
        )
        carry_df = sums_df.unionByName(flagged_chunks[-1].selectExpr(carry_exprs))
    return flagged_chunks
