"""DuckDB reference queries that the tests compare against the output of the batch jobs."""

from __future__ import annotations

from ledgerwatch.quality.fields import get_size_limited_fields
from ledgerwatch.quality.sql import (
    LIMIT_VIOLATIONS,
    STORED_AS_OLD,
    batch_validation_ctes,
    trim_sql,
    union,
)
from ledgerwatch.risk.sql import DAILY_TOTALS, RAISED_ALERTS, enrichment_ctes
from ledgerwatch.schema import (
    STAGED_SPECS,
    SPECS_BY_NAME,
    STORED_SPECS,
    FieldType,
    TableSpec,
)
from ledgerwatch.sources.warehouse import TIMESTAMP_COLUMNS

_WITHIN_LIMITS_AS_NEW = ", ".join(f"""new_{spec.name} AS (
        SELECT 0 AS folder_id, * FROM staged_{spec.name}
        WHERE seq NOT IN (SELECT seq FROM breaches WHERE table_name = '{spec.name}')
    )""" for spec in STAGED_SPECS)
_CLEAN_AS_AUDITED = ", ".join(
    f"audited_{spec.name} AS (FROM judged_{spec.name} WHERE verdict = 'CLEAN')"
    for spec in STAGED_SPECS
)
WITH_DAILY_RUN = f"""
WITH RECURSIVE breaches AS ({LIMIT_VIOLATIONS}), {STORED_AS_OLD}, {_WITHIN_LIMITS_AS_NEW},
{batch_validation_ctes()}, {_CLEAN_AS_AUDITED}, {enrichment_ctes()}, {DAILY_TOTALS}, {RAISED_ALERTS}
"""
"""CTEs for a daily run: `audited_<table>` holds the loaded rows and `raised` holds the alerts."""

LOADED_ROWS = f"""{WITH_DAILY_RUN}
SELECT 'customers' AS table_name, customer_id AS id, NULL::BIGINT AS parent_id, national_id,
       NULL::DECIMAL(15, 2) AS money, NULL::TIMESTAMP AS ts FROM audited_customers
UNION ALL SELECT 'devices', device_id, customer_id, NULL, NULL, last_used FROM audited_devices
UNION ALL SELECT 'accounts', account_id, customer_id, NULL, balance::DECIMAL(15, 2), NULL
          FROM audited_accounts
UNION ALL SELECT 'transactions', transaction_id, from_account_id, NULL, amount::DECIMAL(15, 2), ts
          FROM audited_transactions
UNION ALL SELECT 'auth_logs', auth_id, customer_id, NULL, NULL, ts FROM audited_auth_logs
"""

_RUN_COUNTS = union(
    f"""SELECT '{spec.name}' AS table_name, (SELECT count(*) FROM staged_{spec.name}) AS staged,
               (SELECT count(*) FROM audited_{spec.name}) AS loaded,
               (SELECT count(*) FROM stored_{spec.name}) AS earlier"""
    for spec in STAGED_SPECS
)
_REPORT = f"""
SELECT table_name, staged AS staged_rows, staged - loaded AS rejected_rows, loaded AS loaded_rows,
       earlier + loaded AS final_rows
FROM ({_RUN_COUNTS})
UNION ALL
SELECT 'alerts', 0, 0, count(*), count(*) + (SELECT count(*) FROM stored_alerts) FROM raised
"""
RUN_REPORT = WITH_DAILY_RUN + _REPORT

RUN_REPORT_WITH_MONEY = f"""{WITH_DAILY_RUN}
SELECT *, CASE table_name
    WHEN 'accounts' THEN (SELECT coalesce(sum(balance), 0) FROM (
        SELECT balance FROM stored_accounts UNION ALL SELECT balance FROM audited_accounts))
    WHEN 'transactions' THEN (SELECT coalesce(sum(amount), 0) FROM (
        SELECT amount FROM stored_transactions UNION ALL SELECT amount FROM audited_transactions))
    END AS final_money
FROM ({_REPORT})
"""

LOADED_ROWS_AND_ALERTS = f"""{LOADED_ROWS}
UNION ALL BY NAME
SELECT 'alerts' AS table_name, transaction_id AS id, customer_id AS parent_id, alert_type,
       alert_level, description FROM raised
"""


def _load_attempts_sql(spec: TableSpec) -> str:
    """Build CTEs for a table's raw load attempt and, if that fails, a retry with clean rows."""
    name = spec.name
    bad_key_condition = " OR ".join(
        f"""{key.name} IS NULL OR count(*) OVER (PARTITION BY {key.name}) > 1
            OR {key.name} IN (SELECT {key.name} FROM stored_{name})"""
        for key in spec.unique_keys
    )
    orphan_condition = " OR ".join(
        f"{field.name} IS NOT NULL AND {field.name} NOT IN (FROM held_{field.parent})"
        for field in spec.references
    )
    oversize_condition = " OR ".join(
        (
            f"length({field.name}) > {field.max_length}"
            if field.max_length
            else f"abs({field.name}) >= 10000000000000"
        )
        for field in get_size_limited_fields(spec)
    )
    return f"""
    raw_{name} AS (
        SELECT count(*) AS offered_rows, count(*) FILTER (bad_key) AS bad_key_rows,
               count(*) FILTER (orphan) AS orphan_rows, count(*) FILTER (oversize) AS oversize_rows,
               if(bad_key_rows + orphan_rows + oversize_rows = 0, 'LOADED', 'FAILED') AS status
        FROM (SELECT {bad_key_condition} AS bad_key, {orphan_condition or "false"} AS orphan, {oversize_condition} AS oversize
              FROM staged_{name})
    ),
    held_{name} AS (
        SELECT {spec.id} FROM stored_{name}
        UNION ALL SELECT {spec.id} FROM staged_{name}, raw_{name} r WHERE r.status = 'LOADED'
        UNION ALL SELECT {spec.id} FROM audited_{name}, raw_{name} r WHERE r.status = 'FAILED'
    ),
    offers_{name} AS (
        SELECT '{name}' AS table_name, 'RAW' AS attempt, *,
               if(status = 'LOADED', (SELECT count(*) FROM held_{name}),
                  (SELECT count(*) FROM stored_{name})) AS final_rows FROM raw_{name}
        UNION ALL
        SELECT '{name}', 'CLEAN', (SELECT count(*) FROM audited_{name}), 0, 0, 0, 'LOADED',
               (SELECT count(*) FROM held_{name}) FROM raw_{name} WHERE status = 'FAILED'
    )"""


LOAD_ATTEMPT_OUTCOMES = f"""{WITH_DAILY_RUN}, {", ".join(map(_load_attempts_sql, STAGED_SPECS))}
{union(f"FROM offers_{spec.name}" for spec in STAGED_SPECS)}
"""


def _stored_and_loaded_sql(spec: TableSpec) -> str:
    """Build a CTE of a table's key and money columns after a daily run.

    `since` is 1 for previously stored rows and 2 for newly loaded rows.
    """
    columns = [
        f.name for f in spec.fields if f in spec.keys or f.kind is FieldType.MONEY
    ]
    loaded_sql = f"SELECT {', '.join(columns)}, 2 FROM audited_{spec.name}"
    if spec.name == "alerts":
        new_id = "(SELECT coalesce(max(alert_id), 0) FROM stored_alerts) + row_number() OVER ()"
        loaded_sql = f"SELECT {new_id}, customer_id, transaction_id, 2 FROM raised"
    stored_sql = f"SELECT {', '.join(columns)}, 1 AS since FROM stored_{spec.name}"
    return f"all_{spec.name} AS ({stored_sql} UNION ALL {loaded_sql})"


def _money_total_sql(spec: TableSpec, condition: str = "true") -> str:
    money_columns = [
        field.name for field in spec.fields if field.kind is FieldType.MONEY
    ]
    total_expr = (
        f"coalesce(sum({money_columns[0]}) FILTER ({condition}), 0)"
        if money_columns
        else "NULL"
    )
    return f"{total_expr}::DECIMAL(38, 2)"


_WITH_WAREHOUSE = (
    f"{WITH_DAILY_RUN}, {', '.join(map(_stored_and_loaded_sql, STORED_SPECS))}"
)

TABLE_TOTALS = _WITH_WAREHOUSE + union(
    f"""SELECT '{stage}' AS moment, '{spec.title}' AS sql_name,
               replace(replace('{",".join(spec.columns)}', '_', ''), ',ts', ',timestamp')
                   AS column_names,
               count(*) AS row_count, count(DISTINCT {spec.id}) AS distinct_ids,
               coalesce(sum({"transaction_id" if spec.name == "alerts" else spec.id}), 0)
                   ::DECIMAL(38, 0) AS id_sum,
               {_money_total_sql(spec)} AS money
        FROM all_{spec.name} WHERE since <= {max_since}"""
    for stage, max_since in {"STORED": 1, "LOADED": 2, "COMPACTED": 2}.items()
    for spec in STORED_SPECS
)


def _synced_rows_sql(spec: TableSpec) -> str:
    """Build a CTE that adds `sent_in`: the sync (1 or 2) that sends each row, or 3 for neither."""
    earliest_sync_exprs = [
        f"""if(own.{field.name} IS NULL, 1, coalesce((SELECT min(sent_in) FROM sent_{field.parent}
            WHERE {SPECS_BY_NAME[field.parent].id} = own.{field.name}), 3))"""
        for field in spec.references
    ]
    if spec.name == "customers":
        earliest_sync_exprs.append(
            "if(customer_id = min(customer_id) OVER (PARTITION BY national_id), 1, 3)"
        )
    sent_in = f"greatest(since, {', '.join(earliest_sync_exprs)}) AS sent_in"
    return f"sent_{spec.name} AS (SELECT *, {sent_in} FROM all_{spec.name} own)"


SYNC_REPORTS = f"{_WITH_WAREHOUSE}, {', '.join(map(_synced_rows_sql, STORED_SPECS))}" + union(
    f"""SELECT {sync_no} AS sync_no, '{spec.name}' AS table_name,
               count(*) FILTER (sent_in = {sync_no}) AS sent_rows,
               count(*) FILTER (since <= {sync_no} AND sent_in > {sync_no}) AS held_rows,
               count(*) FILTER (sent_in <= {sync_no}) AS final_rows,
               {_money_total_sql(spec, f"sent_in <= {sync_no}")} AS final_money,
               {len(spec.keys)} AS declared_constraints
        FROM sent_{spec.name}""" for sync_no in (1, 2) for spec in STORED_SPECS
)


def _key_lookup_condition(spec: TableSpec) -> str:
    columns = [(spec, spec.id)]
    columns += [
        (s, f.name) for s in STAGED_SPECS for f in s.references if f.parent == spec.name
    ]
    ids = union(
        f"SELECT {name} FROM staged_{s.name} WHERE {name} != 0" for s, name in columns
    )
    if spec.name != "customers":
        return f"{spec.id} IN ({ids})"
    national_ids = f"SELECT nullif({trim_sql('national_id')}, '') FROM staged_customers"
    return f"{spec.id} IN ({ids}) OR national_id IN ({national_ids})"


_KEY_LOOKUP_ROWS = union(
    f"""SELECT '{spec.name}' AS kind, {spec.id} AS id, NULL::DATE AS txn_date,
               {"national_id" if spec.name == "customers" else "NULL"}::VARCHAR AS national_id,
               {"is_verified" if spec.name == "devices" else "NULL"}::BOOLEAN AS is_verified,
               {"customer_id" if spec.name == "accounts" else "NULL"}::BIGINT AS owner_id,
               NULL::DECIMAL(38, 2) AS stored_spend
        FROM stored_{spec.name} WHERE {_key_lookup_condition(spec)}"""
    for spec in STAGED_SPECS
)
BATCH_KEY_FACTS = f"""{_KEY_LOOKUP_ROWS}
UNION ALL
SELECT 'spend', old.from_account_id, old.ts::DATE, NULL, NULL, NULL, coalesce(sum(old.amount), 0)
FROM stored_transactions old SEMI JOIN staged_transactions new
  ON old.from_account_id = new.from_account_id AND old.ts::DATE = new.ts::DATE
WHERE old.from_account_id != 0 GROUP BY 2, 3
"""

MONTHLY_ROWS = union(
    f"""SELECT '{name}' AS table_name, date_trunc('month', {ts_column})::DATE AS month,
               count(*) AS row_count, sum({SPECS_BY_NAME[name].id})::DECIMAL(38, 0) AS id_sum,
               count(DISTINCT coalesce({ts_column}::DATE, '1970-01-01')) AS files_before,
               1::BIGINT AS files_after
        FROM stored_{name} GROUP BY month"""
    for name, ts_column in TIMESTAMP_COLUMNS.items()
)
"""The file counts assume that each day fits in one task and each month fits in one file."""

_EXTRA_FACT_COUNTS = {
    "customers": "count(national_id)",
    "accounts": "count(DISTINCT customer_id)",
    "transactions": """count(DISTINCT (from_account_id, ts::DATE))
                       FILTER (from_account_id IS NOT NULL AND ts IS NOT NULL)""",
}


def _integrity_checks_sql(spec: TableSpec) -> str:
    fact_count = f"count({spec.id}) + {_EXTRA_FACT_COUNTS.get(spec.name, 0)}"
    checks = ["'COUNT', NULL, count(*), 0", f"'KEY_TABLE', NULL, {fact_count}, 0"]
    for key in spec.unique_keys:
        checks.append(
            f"'KEY', '{key.name}', count(*), count(*) - count(DISTINCT {key.name})"
        )
    for key in spec.references:
        parent_ids = f"SELECT {SPECS_BY_NAME[key.parent].id} FROM stored_{key.parent}"
        orphan_count = f"count({key.name}) FILTER ({key.name} NOT IN ({parent_ids}))"
        checks.append(f"'REFERENCE', '{key.name}', count(*), {orphan_count}")
    return union(
        f"SELECT '{spec.name}', {check} FROM stored_{spec.name}" for check in checks
    )


IMPORT_INTEGRITY_CHECKS = f"""
SELECT *, violating_rows = 0 AS passed
FROM ({union(map(_integrity_checks_sql, STORED_SPECS))})
     checks(table_name, kind, field, checked_rows, violating_rows)
"""

MERGED_DATES = """
SELECT ts::DATE AS txn_date, count(*) FILTER (is_stored) AS stored_rows,
       count(*) FILTER (NOT is_stored) AS inserted_rows, coalesce(sum(amount), 0) AS total_amount
FROM (
    SELECT ts, amount, true AS is_stored FROM stored_transactions
    UNION ALL
    SELECT ts, amount, false FROM staged_transactions
    ANTI JOIN stored_transactions USING (transaction_id)
    WHERE transaction_id != 0 AND coalesce(abs(amount), 0) < 10000000000000
    QUALIFY seq = min(seq) OVER (PARTITION BY transaction_id)
) GROUP BY ALL
"""

MERGED_DEVICES = """
WITH latest AS (
    SELECT * EXCLUDE (seq, run_date) FROM staged_devices WHERE device_id != 0
    QUALIFY seq = max(seq) OVER (PARTITION BY device_id)
),
merged AS (
    SELECT n.* REPLACE (if(o.is_verified, true, n.is_verified) AS is_verified)
    FROM latest n LEFT JOIN stored_devices o USING (device_id)
    UNION ALL FROM stored_devices ANTI JOIN latest USING (device_id)
)
SELECT *, 'UNCHANGED' AS outcome FROM (FROM merged INTERSECT FROM stored_devices)
UNION ALL
SELECT *, if(device_id IN (SELECT device_id FROM stored_devices), 'UPDATED', 'INSERTED')
FROM (FROM merged EXCEPT FROM stored_devices)
"""

EXPORTED_TRANSACTIONS = """
SELECT * EXCLUDE (ts), replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS ts_text
FROM stored_transactions
"""

LOSSLESS_BATCH_COUNTS = union(
    f"""SELECT '{spec.name}' AS table_name, count(*) AS written_rows, count(*) AS read_rows,
               0::BIGINT AS changed_rows FROM staged_{spec.name}"""
    for spec in STAGED_SPECS
)

STORED_COLUMN_COUNTS = union(
    f"""SELECT '{spec.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
        FROM stored_{spec.name}"""
    for spec in STORED_SPECS
    for column in spec.columns
)
