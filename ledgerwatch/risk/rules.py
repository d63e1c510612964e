"""Definitions of the three risk rules, and alert generation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from ledgerwatch.functions.money import format_money


@dataclass(frozen=True)
class Rule:
    """A non-nullable predicate on an enriched transaction, and the alert raised when it is true."""

    alert_type: str
    alert_level: str
    is_broken: Column
    description: Column

    def alert(self) -> Column:
        return struct(
            lit(self.alert_type).alias("alert_type"),
            lit(self.alert_level).alias("alert_level"),
            self.description.alias("description"),
        )


@dataclass(frozen=True)
class Policy:
    """Limits in VND, and the auth methods exempt from each. Only amounts above a limit violate it."""

    high_value_limit: int = 10_000_000
    high_value_methods: tuple[str, ...] = ("BIOMETRIC",)
    daily_limit: int = 20_000_000
    daily_limit_methods: tuple[str, ...] = ("BIOMETRIC", "OTP")

    def high_value_rule(self) -> Rule:
        """Build the high-value rule, which requires the `amount` and `auth_method` columns."""
        is_strong_auth = col("auth_method").isin(*self.high_value_methods)
        return Rule(
            "HIGH_VALUE_NO_STRONG_AUTH",
            "HIGH",
            (col("amount") > self.high_value_limit) & ~is_strong_auth,
            format_string(
                "Transaction %s VND without strong auth", format_money("amount")
            ),
        )

    def device_rule(self) -> Rule:
        """Build the unverified device rule, which requires the `device_verified` column."""
        return Rule(
            "UNVERIFIED_DEVICE",
            "MEDIUM",
            expr("NOT device_verified"),
            lit("Transaction from unverified device"),
        )

    def daily_limit_rule(self) -> Rule:
        """Build the daily limit rule, which requires `daily_total` and `strong_auth_seen`."""
        return Rule(
            "DAILY_LIMIT_NO_STRONG_AUTH",
            "HIGH",
            expr(f"daily_total > {self.daily_limit} AND NOT strong_auth_seen"),
            format_string(
                "Daily total %s VND without strong auth", format_money("daily_total")
            ),
        )

    def rules(self) -> list[Rule]:
        return [self.high_value_rule(), self.device_rule(), self.daily_limit_rule()]

    def lifts_daily_limit(self) -> Column:
        return col("auth_method").isin(*self.daily_limit_methods)


def generate_alerts(transactions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per transaction and violated rule, computed in a single pass."""
    alert_structs = array(*[when(rule.is_broken, rule.alert()) for rule in rules])
    # Filter first so Spark can push a rule's predicate below the joins it does not depend on.
    violations_df = transactions.filter(reduce(or_, [rule.is_broken for rule in rules]))
    return violations_df.select("*", inline(alert_structs)).filter(
        "alert_type IS NOT NULL"
    )
