"""Enrich transactions for the risk rules with owner, auth method, device status and prior spend.

Every lookup table is reduced to one row per join key first, so duplicate keys in a batch never
fan out transactions. Null and 0 ids never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    count,
    expr,
    max_by,
    to_date,
)

from ledgerwatch.functions.money import cast_to_total, total
from ledgerwatch.operators.joins import lookup_join, union_all
from ledgerwatch.schema import Tables
from ledgerwatch.sources.warehouse import MONTH_COLUMN

DEFAULT_AUTH_METHOD = "PASSWORD"


def get_account_owners(accounts: DataFrame, stored_accounts: DataFrame) -> DataFrame:
    """Return each account's `customer_id` from its last batch row, or else from its stored row."""
    combined_df = union_all(
        [accounts, stored_accounts.select("account_id", "customer_id")]
    )
    owner_expr = (
        "if(count(seq) > 0, max_by(customer_id, seq), max(customer_id)) AS customer_id"
    )
    return (
        combined_df.filter("account_id != 0")
        .groupBy("account_id")
        .agg(expr(owner_expr))
    )


def get_verified_devices(devices: DataFrame, stored_devices: DataFrame) -> DataFrame:
    """Return each `device_id` that is verified in its last batch row or in its stored row."""
    combined_df = union_all(
        [devices, stored_devices.select("device_id", "is_verified")]
    )
    verified_expr = (
        "max_by(is_verified, seq) OR any(is_verified AND seq IS NULL) AS verified"
    )
    devices = (
        combined_df.filter("device_id != 0")
        .groupBy("device_id")
        .agg(expr(verified_expr))
    )
    return devices.filter("verified").select("device_id")


def filter_successful_logins(auth_logs: DataFrame) -> DataFrame:
    """Return successful logins with a non-empty `auth_method`."""
    return auth_logs.filter("auth_status = 'SUCCESS' AND auth_method != ''")


def get_latest_logins(logins: DataFrame, order_by: Column | str) -> DataFrame:
    """Return the latest login per customer and device by `order_by`, with a `success_count`."""
    return logins.groupBy("customer_id", "device_id").agg(
        F.max(order_by).alias("last_order"),
        max_by("auth_method", order_by).alias("auth_method"),
        max_by("ts", order_by).alias("ts"),
        count("*").alias("success_count"),
    )


def get_last_delivered_logins(auth_logs: DataFrame) -> DataFrame:
    """Return the last successful login per customer and device by arrival order, not event time."""
    valid_logins = filter_successful_logins(auth_logs).filter(
        "customer_id != 0 AND device_id != 0"
    )
    return get_latest_logins(valid_logins, "seq").withColumnRenamed(
        "last_order", "last_seq"
    )


def aggregate_daily_spend(transactions: DataFrame) -> DataFrame:
    """Return the transaction count and total amount per sending account and date."""
    return (
        transactions.filter("from_account_id IS NOT NULL AND ts IS NOT NULL")
        .groupBy(expr("from_account_id AS account_id"), expr("date(ts) AS txn_date"))
        .agg(count("*").alias("txn_count"), total("amount").alias("total_amount"))
    )


def stored_spend(stored_df: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the stored daily spend for the dates that appear in `transactions`.

    When reading from a warehouse, month partitions with none of these dates are pruned.
    """
    dates_df = transactions.selectExpr("date(ts) AS txn_date").distinct()
    if MONTH_COLUMN in stored_df.columns:
        months = dates_df.selectExpr("collect_set(trunc(txn_date, 'month'))").scalar()
        stored_df = stored_df.filter(array_contains(months, col(MONTH_COLUMN)))
    # Safe to broadcast: there is one row per calendar date, regardless of batch size.
    return aggregate_daily_spend(
        stored_df.join(broadcast(dates_df), expr("date(ts) = txn_date"), "left_semi")
    )


def with_owner(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Add `customer_id` and `txn_date`, and replace null amounts with 0.

    Transactions whose sending account has no owner are dropped, since no rule applies to them.
    """
    senders = owners.filter("customer_id != 0").selectExpr(
        "account_id AS from_account_id", "customer_id"
    )
    return lookup_join(transactions, senders, ["from_account_id"], "inner").withColumns(
        {"amount": expr("coalesce(amount, 0)"), "txn_date": to_date("ts")}
    )


def with_auth_method(
    transactions: DataFrame, logins: DataFrame, exact_case: bool = False
) -> DataFrame:
    """Add the `auth_method` of the owner's login on the device, upper-cased unless `exact_case`."""
    method_expr = "auth_method" if exact_case else "upper(auth_method) AS auth_method"
    methods_df = logins.selectExpr("customer_id", "device_id", method_expr)
    joined_df = lookup_join(transactions, methods_df, ["customer_id", "device_id"])
    return joined_df.fillna({"auth_method": DEFAULT_AUTH_METHOD})


def with_device_status(
    transactions: DataFrame, verified_devices: DataFrame
) -> DataFrame:
    """Add `device_verified`, which is false for a null or unknown device."""
    flags_df = verified_devices.selectExpr("device_id", "true AS device_verified")
    return lookup_join(transactions, flags_df, ["device_id"]).fillna(
        {"device_verified": False}
    )


def with_stored_spend(transactions: DataFrame, spend: DataFrame) -> DataFrame:
    """Add `stored_spend`: the amount the same account has already sent on the same date."""
    totals_df = spend.selectExpr(
        "account_id AS from_account_id", "txn_date", "total_amount AS stored_spend"
    )
    joined_df = lookup_join(transactions, totals_df, ["from_account_id", "txn_date"])
    return joined_df.withColumn("stored_spend", cast_to_total("stored_spend"))


def enrich(
    batch: Tables,
    history: Tables,
    *,
    method: bool = True,
    device: bool = True,
    spend: bool = True,
    literal: bool = False,
) -> DataFrame:
    """Enrich the batch's transactions with their owner and the enabled lookups.

    In literal mode, owners come from batch accounts only and auth methods keep their case.
    """
    stored_accounts = history["accounts"].limit(0) if literal else history["accounts"]
    columns = ["seq", "transaction_id", "from_account_id", "device_id", "amount", "ts"]
    transactions = batch["transactions"].select(*columns)
    df = with_owner(
        transactions, get_account_owners(batch["accounts"], stored_accounts)
    )
    if method:
        df = with_auth_method(
            df, get_last_delivered_logins(batch["auth_logs"]), exact_case=literal
        )
    if device:
        df = with_device_status(
            df, get_verified_devices(batch["devices"], history["devices"])
        )
    if spend:
        df = with_stored_spend(df, stored_spend(history["transactions"], transactions))
    return df.drop("from_account_id", "ts")
