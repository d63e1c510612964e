"""Row-by-row reference implementation of the jobs' rules, operating on lists of dicts."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter

from ledgerwatch.schema import STAGED_SPECS, SPECS_BY_NAME, FieldType


def column_values(rows, column):
    return [row[column] for row in rows]


def matches_spec(spec, row):
    for field in spec.fields:
        value = row[field.name]
        if value and field.max_length and len(value) > field.max_length:
            return False
        if value and field.kind is FieldType.MONEY and abs(value) >= 10**13:
            return False
    return True


def validate_batch(batch, history, check_limits=False):
    """Return each table's rows in `seq` order, with `national_id` trimmed and `verdict` and `field` added."""
    validated = {}
    for spec in STAGED_SPECS:
        validated[spec.name] = []
        for row in sorted(batch[spec.name], key=itemgetter("seq")):
            if row.get("national_id"):
                row = {**row, "national_id": row["national_id"].strip()}
            verdict, field = next(
                _find_violations(spec, row, validated, history), ("CLEAN", None)
            )
            if check_limits and not matches_spec(spec, row):
                verdict = "LIMIT"
            validated[spec.name].append({**row, "verdict": verdict, "field": field})
    return validated


def _find_violations(spec, row, validated, history):
    def filter_by_verdict(table, *verdicts):
        return [other for other in validated[table] if other["verdict"] in verdicts]

    yield from (("MISSING", f.name) for f in spec.keys if not row[f.name])
    if spec.name == "customers" and not re.fullmatch(r"\d{12}", row["national_id"]):
        yield "FORMAT", "national_id"
    for field in spec.unique_keys:
        if row[field.name] in column_values(
            filter_by_verdict(spec.name, "CLEAN", "EXISTS"), field.name
        ):
            yield "DUPLICATE", field.name
    for field in spec.references:
        parents = filter_by_verdict(field.parent, "CLEAN") + history[field.parent]
        if row[field.name] not in column_values(
            parents, SPECS_BY_NAME[field.parent].id
        ):
            yield "ORPHAN", field.name
    for field in spec.unique_keys:
        if row[field.name] in column_values(history[spec.name], field.name):
            yield "EXISTS", field.name


def simulate_daily_run(batch, history):
    """Return the rows that a daily run loads into each of the six tables."""
    validated = validate_batch(batch, history, check_limits=True)
    clean = {
        name: [r for r in rows if r["verdict"] == "CLEAN"]
        for name, rows in validated.items()
    }
    return {**clean, "alerts": list(_generate_alerts(clean, history))}


def _generate_alerts(clean, history):
    def get_customer_id(txn):
        accounts = clean["accounts"] + history["accounts"]
        return next(
            a["customer_id"]
            for a in accounts
            if a["account_id"] == txn["from_account_id"]
        )

    def get_auth_method(txn):
        lookup_key = (get_customer_id(txn), txn["device_id"], "SUCCESS")
        login_key = itemgetter("customer_id", "device_id", "auth_status")
        methods = [
            login["auth_method"]
            for login in clean["auth_logs"]
            if login_key(login) == lookup_key
        ]
        return ["", *filter(None, methods)][-1].upper()

    def filter_same_day(txn, transactions):
        return [t for t in transactions if str(t["ts"])[:10] == str(txn["ts"])[:10]]

    verified_ids = [
        d["device_id"]
        for d in clean["devices"] + history["devices"]
        if d["is_verified"]
    ]
    for txn in filter(get_customer_id, clean["transactions"]):
        same_day = filter_same_day(txn, clean["transactions"])
        batch_txns = [
            t
            for t in same_day
            if t["seq"] <= txn["seq"] and get_customer_id(t) == get_customer_id(txn)
        ]
        history_txns = (
            filter_same_day(txn, history["transactions"]) if txn["ts"] else []
        )
        history_txns = [
            t for t in history_txns if t["from_account_id"] == txn["from_account_id"]
        ]
        amount = txn["amount"] or 0
        total = sum(t["amount"] or 0 for t in batch_txns + history_txns)
        triggered = {
            f"Transaction {amount:,.0f} VND without strong auth": (
                amount > 10_000_000 and get_auth_method(txn) != "BIOMETRIC"
            ),
            "Transaction from unverified device": txn["device_id"] not in verified_ids,
            f"Daily total {total:,.0f} VND without strong auth": (
                total > 20_000_000
                and {"BIOMETRIC", "OTP"}.isdisjoint(map(get_auth_method, batch_txns))
            ),
        }
        for description in filter(triggered.get, triggered):
            yield txn["transaction_id"], get_customer_id(txn), description


def alert_types_by_transaction(alerts):
    """Map each transaction id to its sorted, comma-separated alert types."""
    type_by_prefix = {
        "Daily": "DAILY_LIMIT_NO_STRONG_AUTH",
        "Transaction from": "UNVERIFIED_DEVICE",
        "Transaction": "HIGH_VALUE_NO_STRONG_AUTH",
    }
    types_by_txn = {}
    for transaction_id, _, description in alerts:
        alert_type = type_by_prefix[
            next(filter(description.startswith, type_by_prefix))
        ]
        types_by_txn.setdefault(transaction_id, []).append(alert_type)
    return {
        transaction_id: ",".join(sorted(types))
        for transaction_id, types in types_by_txn.items()
    }


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def parse_json_array(content):
    """Parse a JSON array of objects, returning None for any other content."""
    try:
        parsed = json.loads(content, parse_int=RawJsonNumber, parse_float=RawJsonNumber)
    except ValueError:
        return None
    is_object_array = isinstance(parsed, list) and all(
        isinstance(item, dict) for item in parsed
    )
    return parsed if is_object_array else None


def parse_folder_batches(inbox, text_as_written=False):
    """Parse each folder into five typed tables, adding `seq` and a `bad_values` count to each row."""
    contents = {
        (file["folder_id"], file["file_name"]): file["content"] for file in inbox
    }
    batches = {}
    for folder in sorted({folder for folder, _ in contents}):
        for spec in STAGED_SPECS:
            rows = batches.setdefault(folder, {}).setdefault(spec.name, [])
            for record in (
                parse_json_array(contents.get((folder, spec.file_name), "")) or []
            ):
                raw_values = {f: record.get(f.delivered) for f in spec.fields}
                row = {
                    f.name: _cast_value(f, value, text_as_written)
                    for f, value in raw_values.items()
                }
                bad_count = sum(
                    value is not None and row[f.name] is None
                    for f, value in raw_values.items()
                )
                rows.append({"seq": len(rows), **row, "bad_values": bad_count})
    return batches


def to_staged_row(spec, record):
    """Cast a record with strictly typed keys; `fits` flags whether all non-key values are valid."""
    row = {
        f.name: _cast_value(f, record.get(f.delivered), f not in spec.keys)
        for f in spec.fields
    }
    non_key_fields = [field for field in spec.fields if field not in spec.keys]
    cast_failed = any(
        record.get(f.delivered) is not None and row[f.name] is None
        for f in non_key_fields
    )
    return {
        **row,
        "fits": not cast_failed and matches_spec(spec, {**row, "national_id": None}),
    }


def _cast_value(field, value, text_as_written):
    is_text = type(value) is str
    is_number = type(value) is RawJsonNumber
    if field.kind is FieldType.FLAG:
        return value if isinstance(value, bool) else None
    if field.kind is FieldType.TEXT:
        if (
            is_text
            or is_number
            and (text_as_written or field.unique and value.isdigit())
        ):
            return str(value)
        serialized = json.dumps(value, separators=(",", ":")).replace('"1"', "1")
        return serialized if text_as_written and value is not None else None
    if field.kind is FieldType.TIME:
        try:
            return (
                datetime.fromisoformat(value) if is_text and len(value) >= 19 else None
            )
        except ValueError:
            return None
    if not (is_text or is_number):
        return None
    if field.kind is FieldType.ID:
        is_integer = re.fullmatch(r"-?\d+" if is_number else r"\d+", value.strip())
        return int(value) if is_integer and int(value) < 2**63 else None
    if is_text and not re.fullmatch(r"-?\d+(\.\d+)?", value.strip()):
        return None
    amount = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**13 else None
