"""A small synthetic dataset with a high density of edge cases.

IDs are drawn from small ranges to produce duplicate keys and orphaned foreign keys. One account
sends a third of the transactions, and amounts sit on the thresholds. Timestamps include ties,
window boundaries and the hour skipped by daylight saving time.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from ledgerwatch.schema import STAGED_SPECS, STORED_SPECS

AMOUNTS = "0 0.01 -4000000 3000000 6500000.50 9999999.99 10000000 10000000.50 10000001.50 20000000"
OFFSETS = [
    timedelta(minutes=15 * n, microseconds=us)
    for n in (0, 1, 2, 86)
    for us in (0, 1, 2500)
]
TEXTS = {
    "name": ["Lê Thị", 'O"Neil\n', "", "😀" * 100],
    "address": ["1 Ferry Road", " "],
    "contact": ["+999 1", "x" * 50],
    "password_hash": ["not-a-real-hash"],
    "device_type": ["Phone", "phone", "Laptop "],
    "device_info": ["Agent/1", "Agent/2"],
    "account_type": ["CHECKING", "CHECKING", "SAVINGS", "SAVINGS ", ""],
    "currency": ["VND", "usd"],
    "status": ["ACTIVE", "FROZEN", "closed", "CLOSED "],
    "txn_type": ["TRANSFER", "payment ", ""],
    "auth_method": ["Password"] * 5
    + ["OTP", "otp", "Biometric", "BIOMETRIC", " OTP", "", " "],
    "auth_status": ["SUCCESS"] * 4 + ["FAIL"] * 7 + ["success"],
    "alert_type": [
        "HIGH_VALUE_NO_STRONG_AUTH",
        "UNVERIFIED_DEVICE",
        "unverified_device",
    ],
    "alert_level": ["HIGH", "MEDIUM", "high"],
    "description": ["earlier alert"],
}
ROW_COUNTS = dict(
    customers=40, devices=50, accounts=50, transactions=300, auth_logs=250, alerts=60
)
MALFORMED_VALUES = [
    "",
    " ",
    " 7 ",
    "007",
    "-3",
    "n/a",
    1.0,
    2.5e16,
    0.125,
    True,
    [1],
    {"a": "]"},
    2**63,
]


def generate_edge_case_tables(seed):
    """Generate all tables of a dataset as lists of rows."""
    rng = random.Random(seed)
    tables = {"inbox_files": _inbox(rng)}
    for spec in STORED_SPECS:
        ids = rng.sample(
            range(-1, ROW_COUNTS[spec.name]), ROW_COUNTS[spec.name] * 3 // 4
        )
        rows = [
            {**_random_row(rng, spec, fits=True), spec.id: row_id} for row_id in ids
        ]
        if spec.name == "customers":
            rows = [
                {**row, "national_id": f"{3 * n:012}"} for n, row in enumerate(rows)
            ]
        tables[f"stored_{spec.name}"] = rows
    for spec in STAGED_SPECS:
        rows = [
            _random_row(rng, spec, fits=False) for _ in range(ROW_COUNTS[spec.name])
        ]
        rows += rng.sample(rows, 8) + rng.sample(tables[f"stored_{spec.name}"], 3)
        rng.shuffle(rows)
        tables[f"staged_{spec.name}"] = [
            {
                **row,
                "seq": 7 * n - 20,
                "run_date": date(2025, 3, 9 + 2 * n // len(rows)),
            }
            for n, row in enumerate(rows)
        ][::-1]
    return tables


def split_across_three_days(tables, seed):
    """Distribute staged rows and inbox files across three days, duplicating some files."""
    rng = random.Random(seed)
    split_tables = dict(tables)
    for name in (f"staged_{spec.name}" for spec in STAGED_SPECS):
        split_tables[name] = [
            r | {"run_date": date(2025, 3, rng.randint(8, 10))} for r in tables[name]
        ]
    duplicate_files = [
        (-1 - f[0], rng.choice([f[1], 41]), *f[2:]) for f in tables["inbox_files"]
    ]
    split_tables["inbox_files"] = [
        (
            file_id,
            folder_id,
            name,
            datetime(2025, 3, 8, 23, 50) + _random_delay(rng, folder_id),
            text,
        )
        for file_id, folder_id, name, _, text in tables["inbox_files"]
        + rng.sample(duplicate_files, 50)
    ]
    return split_tables


def _random_delay(rng, folder_id):
    return timedelta(days=folder_id % 2, minutes=rng.choice([0] * 9 + [5, 160]))


def _random_row(rng, spec, fits, null_share=0.04):
    row = {}
    for field in spec.fields:
        is_null = rng.random() < null_share and not field.not_null
        row[field.name] = None if is_null else _random_value(rng, spec, field, fits)
    return row


def _random_value(rng, spec, field, fits):
    overflows = not fits and rng.random() < 0.03
    if field.name == spec.id:
        return rng.randrange(-1, 2 * ROW_COUNTS[spec.name])
    if field.parent:
        return rng.choice([5, *rng.sample(range(-1, ROW_COUNTS[field.parent] + 5), 2)])
    if field.name == "national_id":
        digits = f"{rng.randrange(60):012}"
        return rng.choice(
            [digits] * 9 + [f"　{digits}\t\n", digits[1:], "\xa0", "１" * 12]
        )
    if field.name == "username":
        return rng.choice(["user", "user", " user", "USER"]) + str(rng.randrange(25))
    if field.name == "is_verified":
        return rng.random() < 0.6
    if field.name in ("amount", "balance"):
        valid_amount = rng.choice([*AMOUNTS.split() * 2, "900000000"])
        return Decimal(-(10**13) if overflows else valid_amount)
    if field.name in TEXTS:
        return (
            "é" * (field.max_length + 1) if overflows else rng.choice(TEXTS[field.name])
        )
    return datetime(2025, 3, rng.choice([1, 8, 9]), 2, 15) + rng.choice(OFFSETS)


def _inbox(rng):
    files = []
    for folder_id in range(40):
        contents = {
            spec.file_name: _random_file_content(rng, spec, folder_id)
            for spec in STAGED_SPECS
        }
        contents.update(
            {"branches.json": '[{"a": 1}]', "notes.txt": "[]", "Devices.json": "{}"}
        )
        files += [(folder_id, *file) for file in contents.items() if rng.random() < 0.9]
    landed_at = datetime(2025, 3, 9)
    return [
        (n, folder_id, name, landed_at, text)
        for n, (folder_id, name, text) in enumerate(files)
    ]


def _random_file_content(rng, spec, folder_id):
    records = []
    for position in range(rng.randrange(4)):
        row = _random_row(rng, spec, fits=rng.random() < 0.5, null_share=0.02)
        for field in spec.keys:
            if rng.random() < 0.85:
                key = 1000 + 3 * folder_id + (0 if field.parent else position)
                is_text_key = field.name == "national_id"
                row[field.name] = (
                    rng.choice([f"{key:012}", 10**11 + key]) if is_text_key else key
                )
        record = {field.delivered: row[field.name] for field in spec.fields}
        if rng.random() < (0.5 if spec.name == "transactions" else 0.1):
            record[rng.choice([*record, "Extra"])] = rng.choice(MALFORMED_VALUES)
        records.append(record)
    text = json.dumps(records, default=str, indent=rng.choice([None, 2]))
    return rng.choice([text] * 20 + [text[:-1], text + "]", "", text[1:-1]])
