"""Generates five related synthetic tables, with some duplicate ids to exercise validation.

Every table is derived from a range of row numbers alone, with no shuffles, joins or state.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.text import to_single_line
from ledgerwatch.synthetic.draws import RandomSampler, ParentChildMapping, IdGenerator

# Per table: (percentage of rows with a duplicate id, minimum id, maximum id).
ID_RULES = {
    "customers": (20, 1_000, 999_999),
    "devices": (15, 10_000, 9_999_999),
    "accounts": (10, 100_000, 99_999_999),
    "transactions": (25, 1_000_000, 999_999_999),
    "auth_logs": (30, 10_000, 9_999_999),
}

# Values of the categorical columns, sampled uniformly, and ranges of the monetary columns.
DEVICE_TYPES = ("Phone", "Tablet", "Laptop")
ACCOUNT_TYPES = ("CHECKING", "SAVINGS", "BUSINESS")
CURRENCIES = ("USD", "VND", "EUR")
STATUSES = ("ACTIVE", "FROZEN", "CLOSED")
TXN_TYPES = ("TRANSFER", "PAYMENT")
AUTH_METHODS = ("OTP", "Biometric", "Password")
AUTH_STATUSES = ("SUCCESS", "FAIL")
BALANCE_RANGE = (1_000, 1_000_000)
AMOUNT_RANGE = (20_000_000, 100_000_000)

# Word lists for synthetic names, addresses and user agents.
GIVEN_NAMES = (
    "An",
    "Binh",
    "Chi",
    "Dung",
    "Giang",
    "Hoa",
    "Khanh",
    "Lan",
    "Minh",
    "Nam",
    "Thu",
)
FAMILY_NAMES = (
    "Bui",
    "Dang",
    "Do",
    "Hoang",
    "Le",
    "Ngo",
    "Nguyen",
    "Pham",
    "Tran",
    "Vu",
)
STREETS = (
    "Bamboo Lane",
    "Ferry Road",
    "Lantern Street",
    "Lotus Avenue",
    "Market Street",
)
TOWNS = ("Eastbank", "Highfield", "Lakeside", "Northport", "Rivermouth")
PLATFORMS = (
    "Linux; Android 14",
    "iPhone; CPU iPhone OS 17_4",
    "Windows NT 10.0",
    "Macintosh",
)


@dataclass(frozen=True)
class Recipe:
    """Settings for a synthetic batch. The same config always produces the same rows.

    Attributes:
        as_of: The upper bound for all generated timestamps.
    """

    customers: int
    transactions: int
    auth_logs: int
    seed: int = 0
    as_of: datetime = datetime(2025, 3, 8)

    @classmethod
    def for_customers(cls, customers: int, **kwargs: object) -> Recipe:
        """Create a config with the default five transactions and three logins per customer."""
        return cls(customers, 5 * customers, 3 * customers, **kwargs)

    def draws(self, table: str) -> RandomSampler:
        return RandomSampler(self.seed, table)

    def families(self, table: str) -> ParentChildMapping:
        return ParentChildMapping(self.draws(table))

    def ids(self, table: str) -> IdGenerator:
        row_counts = {"transactions": self.transactions, "auth_logs": self.auth_logs}
        return IdGenerator(
            self.draws(table),
            *ID_RULES[table],
            row_counts.get(table, 3 * self.customers),
        )


def generate(spark: SparkSession, config: Recipe) -> dict[str, DataFrame]:
    """Generate a full batch in which every foreign key resolves and `seq` starts at 0."""
    return {
        "customers": customers(spark, config),
        "devices": generate_devices(spark, config),
        "accounts": generate_accounts(spark, config),
        "transactions": transactions(spark, config),
        "auth_logs": auth_logs(spark, config),
    }


def customers(spark: SparkSession, config: Recipe) -> DataFrame:
    sampler = config.draws("customers")
    given_name = sampler.choice("given", GIVEN_NAMES)
    family_name = sampler.choice("family", FAMILY_NAMES)
    street = f"{sampler.below('house', 999)} + 1, {sampler.choice('street', STREETS)}"
    town = f"{sampler.choice('town', TOWNS)}, {sampler.digits('postcode', 5)}"
    alphabet = string.ascii_letters + string.digits
    hash_chars = [
        f"substr('{alphabet}', int({sampler.below(f'token {n}', 62)}) + 1, 1)"
        for n in range(12)
    ]
    df = _seq_range(spark, config.customers).selectExpr(
        "seq",
        f"{config.ids('customers').of('seq')} AS customer_id",
        f"{sampler.digits('national id', 12)} AS national_id",
        f"{family_name} || ' ' || {given_name} AS name",
        f"format_string('%d %s\\n%s %s', {street}, {town}) AS address",
        f"'+999 ' || {sampler.digits('phone', 9)} AS contact",
        f"lower({given_name} || '.' || {family_name}) || seq AS username",
        f"concat({', '.join(hash_chars)}) AS password_hash",
    )
    return df.withColumn("address", to_single_line("address"))


def generate_devices(spark: SparkSession, config: Recipe) -> DataFrame:
    sampler = config.draws("devices")
    user_agent_args = (
        f"{sampler.choice('platform', PLATFORMS)}, {sampler.below('release', 40)}"
    )
    return _generate_customer_child_rows(spark, config, "devices").selectExpr(
        "seq",
        f"{config.ids('devices').of('seq')} AS device_id",
        "customer_id",
        f"{sampler.choice('type', DEVICE_TYPES)} AS device_type",
        f"format_string('Mozilla/5.0 (%s) BankApp/4.%d', {user_agent_args}) AS device_info",
        f"{sampler.below('verified', 2)} = 1 AS is_verified",
        f"{sampler.time_before('last used', config.as_of, days=30)} AS last_used",
    )


def generate_accounts(spark: SparkSession, config: Recipe) -> DataFrame:
    sampler = config.draws("accounts")
    return _generate_customer_child_rows(spark, config, "accounts").selectExpr(
        "seq",
        f"{config.ids('accounts').of('seq')} AS account_id",
        "customer_id",
        f"{sampler.choice('type', ACCOUNT_TYPES)} AS account_type",
        f"{sampler.money('balance', *BALANCE_RANGE)} AS balance",
        f"{sampler.choice('currency', CURRENCIES)} AS currency",
        f"{sampler.choice('status', STATUSES)} AS status",
    )


def transactions(spark: SparkSession, config: Recipe) -> DataFrame:
    """Generate transactions between random accounts with different ids.

    Each uses a device owned by the sending account's holder. The result is empty unless at least
    two distinct account ids exist.
    """
    sampler = config.draws("transactions")
    account_ids = config.ids("accounts")
    account_mapping = config.families("accounts")
    account_count = spark.sql(
        f"SELECT {account_mapping.first_child(f'{config.customers}L')}"
    ).first()[0]
    fallback_candidates = _seq_range(spark, account_count).filter(
        f"seq > 0 AND {account_ids.is_fresh('seq')}"
    )
    fallback_row = fallback_candidates.first()

    # Each expression yields a row number in another table. A receiver with the same id as the
    # sender is replaced by the row with the first distinct id or, if that also matches, the second.
    fallback_receiver = (
        f"if(source = 0, {fallback_row.seq if fallback_row else 'NULL'}, 0)"
    )
    row_number_exprs = {
        "sender": sampler.below("sender", account_count),
        "receiver": sampler.below("receiver", account_count),
        "holder": account_mapping.parent_of("sender"),
        "device": config.families("devices").any_child("holder", sampler),
        "source": account_ids.origin("sender"),
        "drawn": account_ids.origin("receiver"),
        "target": f"if(drawn = source, {fallback_receiver}, drawn)",
    }
    df = _seq_range(spark, config.transactions if fallback_row else 0)
    for name, expr in row_number_exprs.items():
        df = df.withColumn(name, F.expr(expr))
    return df.selectExpr(
        "seq",
        f"{config.ids('transactions').of('seq')} AS transaction_id",
        f"{account_ids.of_origin('source')} AS from_account_id",
        f"{account_ids.of_origin('target')} AS to_account_id",
        f"{config.ids('devices').of('device')} AS device_id",
        f"{sampler.choice('type', TXN_TYPES)} AS txn_type",
        f"{sampler.money('amount', *AMOUNT_RANGE)} AS amount",
        f"{sampler.time_before('time', config.as_of, days=10)} AS ts",
    )


def auth_logs(spark: SparkSession, config: Recipe) -> DataFrame:
    """Generate login attempts, each by a random customer on one of their devices."""
    sampler = config.draws("auth_logs")
    return (
        _seq_range(spark, config.auth_logs if config.customers else 0)
        .withColumn("customer", F.expr(sampler.below("customer", config.customers)))
        .withColumn(
            "device", F.expr(config.families("devices").any_child("customer", sampler))
        )
        .selectExpr(
            "seq",
            f"{config.ids('auth_logs').of('seq')} AS auth_id",
            f"{config.ids('customers').of('customer')} AS customer_id",
            f"{config.ids('devices').of('device')} AS device_id",
            f"{sampler.choice('method', AUTH_METHODS)} AS auth_method",
            f"{sampler.choice('status', AUTH_STATUSES)} AS auth_status",
            f"{sampler.time_before('time', config.as_of, days=7)} AS ts",
        )
    )


def _seq_range(spark: SparkSession, row_count: int) -> DataFrame:
    return spark.range(row_count).toDF("seq")


def _generate_customer_child_rows(
    spark: SparkSession, config: Recipe, table: str
) -> DataFrame:
    """Generate `seq` and `customer_id` for a child table with 1 to 3 rows per customer row."""
    mapping = config.families(table)
    child_seqs = (
        f"sequence({mapping.first_child('seq')}, {mapping.first_child('seq + 1')} - 1)"
    )
    customer_id = f"{config.ids('customers').of('seq')} AS customer_id"
    parents = _seq_range(spark, config.customers).selectExpr(
        customer_id, f"{child_seqs} AS children"
    )
    return parents.selectExpr("explode(children) AS seq", "customer_id")
