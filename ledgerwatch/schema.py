"""The six banking tables, declared once for readers, checks and writers alike."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]
"""Frames by table name: a delivered batch, or the history that the warehouse holds."""

MONEY_PRECISION = 13
"""Digits before the point that the warehouse has room for."""


class FieldType(Enum):
    """What a column holds, with its type in the warehouse."""

    ID = "bigint"
    TEXT = "string"
    FLAG = "boolean"
    MONEY = "decimal(15,2)"
    TIME = "timestamp_ntz"

    @property
    def staged_type(self) -> str:
        """The type before validation, wide enough for oversized money to be reported."""
        return "decimal(18,2)" if self is FieldType.MONEY else self.value


@dataclass(frozen=True)
class Field:
    """A column and its constraints.

    Attributes:
        delivered: Its name in JSON files.
        unique: No two rows may share a value.
        parent: The table whose ids it points to.
        pattern: A regular expression for the whole trimmed value of a key.
        not_null: The warehouse refuses nulls although the column is no key.
        default: SQL for the value of an omitted column, where defaults are asked for.
    """

    name: str
    delivered: str
    kind: FieldType
    max_length: int | None = None
    unique: bool = False
    parent: str | None = None
    pattern: str | None = None
    not_null: bool = False
    default: str | None = None

    @property
    def title(self) -> str:
        """Its name in SQL, such as `FromAccountID`."""
        if self.name == "ts":
            return "Timestamp"
        return "".join(
            "ID" if word == "id" else word.title() for word in self.name.split("_")
        )


@dataclass(frozen=True)
class TableSpec:
    """A table whose first field is its own id.

    Attributes:
        title: Its name in messages and in SQL databases.
        file_name: The file that holds it in a delivered folder.
    """

    name: str
    title: str
    file_name: str
    fields: tuple[Field, ...]

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def file_stem(self) -> str:
        return self.file_name.removesuffix(".json")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def keys(self) -> list[Field]:
        """Unique keys and references: the fields that a delivered row must fill."""
        return [field for field in self.fields if field.unique or field.parent]

    @property
    def unique_keys(self) -> list[Field]:
        return [field for field in self.fields if field.unique]

    @property
    def references(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def parents(self) -> list[str]:
        return list(dict.fromkeys(field.parent for field in self.references))

    @property
    def stored_schema(self) -> str:
        return ", ".join(f"{field.name} {field.kind.value}" for field in self.fields)

    @property
    def staged_schema(self) -> str:
        """The columns of a delivery: arrival order and run date, then the table's own."""
        own = ", ".join(
            f"{field.name} {field.kind.staged_type}" for field in self.fields
        )
        return f"seq bigint, run_date date, {own}"

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def with_unique_key(self, name: str) -> TableSpec:
        """This table with one more field that is required and unique."""
        fields = [replace(f, unique=True) if f.name == name else f for f in self.fields]
        return replace(self, fields=tuple(fields))

    def without_references(self) -> TableSpec:
        """This table with its references as ordinary, unchecked fields."""
        return replace(self, fields=tuple(replace(f, parent=None) for f in self.fields))


# The names, sizes and keys that deliveries and the warehouse agree on.
CUSTOMERS = TableSpec(
    "customers",
    "Customer",
    "customers.json",
    (
        Field("customer_id", "CustomerID", FieldType.ID, unique=True),
        Field(
            "national_id",
            "NationalID",
            FieldType.TEXT,
            20,
            unique=True,
            pattern=r"\p{Nd}{12}",
        ),
        Field("name", "Name", FieldType.TEXT, 100),
        Field("address", "Address", FieldType.TEXT, 255),
        Field("contact", "Contact", FieldType.TEXT, 50),
        Field("username", "Username", FieldType.TEXT, 50),
        Field("password_hash", "PasswordHash", FieldType.TEXT, 255),
    ),
)
DEVICES = TableSpec(
    "devices",
    "Device",
    "devices.json",
    (
        Field("device_id", "DeviceID", FieldType.ID, unique=True),
        Field("customer_id", "CustomerID", FieldType.ID, parent="customers"),
        Field("device_type", "DeviceType", FieldType.TEXT, 50),
        Field("device_info", "DeviceInfo", FieldType.TEXT, 255),
        Field("is_verified", "IsVerified", FieldType.FLAG, default="false"),
        Field("last_used", "LastUsed", FieldType.TIME),
    ),
)
ACCOUNTS = TableSpec(
    "accounts",
    "Account",
    "accounts.json",
    (
        Field("account_id", "AccountID", FieldType.ID, unique=True),
        Field("customer_id", "CustomerID", FieldType.ID, parent="customers"),
        Field("account_type", "AccountType", FieldType.TEXT, 50),
        Field("balance", "Balance", FieldType.MONEY),
        Field("currency", "Currency", FieldType.TEXT, 3),
        Field("status", "Status", FieldType.TEXT, 20),
    ),
)
TRANSACTIONS = TableSpec(
    "transactions",
    "Transaction",
    "transactions.json",
    (
        Field("transaction_id", "TransactionID", FieldType.ID, unique=True),
        Field("from_account_id", "FromAccountID", FieldType.ID, parent="accounts"),
        Field("to_account_id", "ToAccountID", FieldType.ID, parent="accounts"),
        Field("device_id", "DeviceID", FieldType.ID, parent="devices"),
        Field("txn_type", "TxnType", FieldType.TEXT, 20),
        Field("amount", "Amount", FieldType.MONEY),
        Field("ts", "Timestamp", FieldType.TIME),
    ),
)
AUTH_LOGS = TableSpec(
    "auth_logs",
    "AuthenticationLog",
    "auth_logs.json",
    (
        Field("auth_id", "AuthID", FieldType.ID, unique=True),
        Field("customer_id", "CustomerID", FieldType.ID, parent="customers"),
        Field("device_id", "DeviceID", FieldType.ID, parent="devices"),
        Field("auth_method", "AuthMethod", FieldType.TEXT, 20),
        Field("auth_status", "AuthStatus", FieldType.TEXT, 10),
        Field("ts", "Timestamp", FieldType.TIME),
    ),
)
ALERTS = TableSpec(
    "alerts",
    "RiskAlerts",
    "risk_alerts.json",
    (
        Field("alert_id", "AlertID", FieldType.ID, unique=True),
        Field("customer_id", "CustomerID", FieldType.ID, parent="customers"),
        Field("transaction_id", "TransactionID", FieldType.ID, parent="transactions"),
        Field("alert_type", "alert_type", FieldType.TEXT, 50, not_null=True),
        Field("alert_level", "alert_level", FieldType.TEXT, 20, default="'MEDIUM'"),
        Field("description", "description", FieldType.TEXT, 255),
        Field("created_at", "timestamp", FieldType.TIME, default="current_timestamp"),
    ),
)

# Parents come before their children.
STAGED_SPECS = (CUSTOMERS, DEVICES, ACCOUNTS, TRANSACTIONS, AUTH_LOGS)
STORED_SPECS = (*STAGED_SPECS, ALERTS)
SPECS_BY_NAME = {spec.name: spec for spec in STORED_SPECS}
