"""What the quality queries return, stated in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from ledgerwatch.schema import (
    STAGED_SPECS,
    SPECS_BY_NAME,
    STORED_SPECS,
    Field,
    FieldType,
    TableSpec,
)

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"

_CHILD_SPECS = STAGED_SPECS[1:]
_PARENT_SPECS = STAGED_SPECS[:3]


def union(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def trim_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def _concat_matching_names_sql(tests: Iterable[tuple[str, str]]) -> str:
    cases = ", ".join(f"CASE WHEN {test} THEN '{name}' END" for name, test in tests)
    return f"concat_ws(',', {cases})"


def _all_ids_sql(table: str) -> str:
    own = SPECS_BY_NAME[table].id
    return f"""(SELECT {own} FROM staged_{table} WHERE {own} IS NOT NULL
                UNION SELECT {own} FROM stored_{table})"""


_NATIONAL_ID = trim_sql("national_id")
_IS_TWELVE_DIGITS = r"regexp_full_match(national_id, '\p{Nd}{12}')"

_MISSING_VALUES = union(
    f"""SELECT '{spec.name}' AS table_name, seq, '{f.name}' AS field, {place} AS place,
               CASE WHEN {f.name} IS NULL THEN 'NULL'
                    WHEN {f.kind is FieldType.ID} AND {f.name}::VARCHAR = '0' THEN 'ZERO'
                    WHEN {trim_sql(f.name + '::VARCHAR')} = '' THEN 'BLANK' END AS reason
        FROM staged_{spec.name}"""
    for spec in STAGED_SPECS
    for place, f in enumerate(spec.keys)
)
MISSING_KEYS = f"""
SELECT table_name, seq, arg_min(field, place) AS field, arg_min(reason, place) AS reason,
       count(*)::INT AS missing_count
FROM ({_MISSING_VALUES}) WHERE reason IS NOT NULL GROUP BY ALL
"""

NATIONAL_ID_FORMATS = f"""
SELECT seq, national_id,
       CASE WHEN coalesce(national_id, '') = '' THEN 'MISSING'
            WHEN {_IS_TWELVE_DIGITS} THEN 'VALID' ELSE 'FORMAT' END AS status,
       national_id IS DISTINCT FROM delivered AS was_trimmed
FROM (SELECT seq, national_id AS delivered, {_NATIONAL_ID} AS national_id FROM staged_customers)
"""


def _field_size_sql(field: Field) -> str:
    if field.kind is FieldType.MONEY:
        return f"length(floor(abs({field.name}))::VARCHAR)"
    return f"length({trim_sql(field.name) if field.unique else field.name})"


_FIELD_SIZES = union(
    f"""SELECT '{spec.name}' AS table_name, seq, '{f.name}' AS field,
               {f.max_length or 13} AS allowed_size, {_field_size_sql(f)}::INT AS actual_size
        FROM staged_{spec.name}"""
    for spec in STAGED_SPECS
    for f in spec.fields
    if f.kind in (FieldType.TEXT, FieldType.MONEY)
)
LIMIT_VIOLATIONS = f"SELECT * FROM ({_FIELD_SIZES}) WHERE actual_size > allowed_size"

UNKNOWN_REFERENCES = union(
    f"""SELECT '{spec.name}' AS table_name, seq, '{f.name}' AS field,
               '{f.parent}' AS parent_table, {f.name} AS missing_id
        FROM staged_{spec.name} WHERE {f.name} != 0 AND {f.name} NOT IN {_all_ids_sql(f.parent)}"""
    for spec in _CHILD_SPECS
    for f in spec.references
)

RESENT_ROWS = union(
    f"""SELECT '{spec.name}' AS table_name, seq, {spec.id} AS id,
               {_concat_matching_names_sql((c, f"n.{c} IS DISTINCT FROM o.{c}") for c in spec.columns)}
                   AS changed_fields
        FROM staged_{spec.name} n JOIN stored_{spec.name} o USING ({spec.id})"""
    for spec in _CHILD_SPECS
)

EXISTING_CUSTOMER_MATCHES = f"""
SELECT seq, if(matched_by_id IS NULL, 'national_id', 'customer_id') AS field,
       matched_by_id, matched_by_national_id
FROM (
    SELECT seq,
           (SELECT o.customer_id FROM stored_customers o
            WHERE o.customer_id = n.customer_id) AS matched_by_id,
           (SELECT min(o.customer_id) FROM stored_customers o
            WHERE o.national_id = {trim_sql("n.national_id")}) AS matched_by_national_id
    FROM staged_customers n
) WHERE coalesce(matched_by_id, matched_by_national_id) IS NOT NULL
"""


def _combined_values_sql(spec: TableSpec, column: str) -> str:
    states = ["stored", "staged"] if spec in STAGED_SPECS else ["stored"]
    return (
        "("
        + union(f"SELECT {column} AS v FROM {state}_{spec.name}" for state in states)
        + ")"
    )


_UNIQUE_KEY_VIOLATIONS = union(
    f"""SELECT '{spec.name}' AS table_name, '{f.name}' AS field, 'KEY' AS kind,
               count(*) - count(DISTINCT v) AS violating_rows FROM {_combined_values_sql(spec, f.name)}"""
    for spec in STORED_SPECS
    for f in spec.unique_keys
)
_FOREIGN_KEY_VIOLATIONS = union(
    f"""SELECT '{spec.name}', '{f.name}', 'REFERENCE', count(v) FROM {_combined_values_sql(spec, f.name)}
        ANTI JOIN {_combined_values_sql(SPECS_BY_NAME[f.parent], SPECS_BY_NAME[f.parent].id)} USING (v)"""
    for spec in STORED_SPECS
    for f in spec.references
)
KEY_VIOLATIONS = f"""
SELECT *, violating_rows = 0 AS passed FROM ({_UNIQUE_KEY_VIOLATIONS} UNION ALL {_FOREIGN_KEY_VIOLATIONS})
"""


def _dedup_cte(name: str, rows: str, keys: Sequence[str]) -> str:
    """A recursive table whose `won` rows share no key with an earlier row that won."""
    columns = ", ".join(["folder_id", "seq", *keys])
    leads = " AND ".join(
        f"seq = min(seq) OVER (PARTITION BY folder_id, {key})" for key in keys
    )
    lost = " OR ".join(
        f"bool_or(won) OVER (PARTITION BY folder_id, {key})" for key in keys
    )
    return f"""{name} AS (
        SELECT {columns}, {leads} AS won FROM {rows}
        UNION ALL
        SELECT {columns}, {leads} FROM (SELECT * FROM {name} QUALIFY NOT ({lost}))
    )"""


DEDUPLICATED_CUSTOMERS = f"""
WITH RECURSIVE fit AS (
    SELECT * FROM (SELECT 0 AS folder_id, seq, customer_id, {_NATIONAL_ID} AS national_id
                   FROM staged_customers)
    WHERE customer_id != 0 AND {_IS_TWELVE_DIGITS}
), {_dedup_cte("claims", "fit", ["customer_id", "national_id"])}
SELECT c.seq, c.customer_id, c.national_id,
       CASE WHEN i.seq IS NOT NULL THEN 'DUPLICATE_ID'
            WHEN n.seq IS NOT NULL THEN 'DUPLICATE_NATIONAL_ID' ELSE 'ACCEPTED' END AS verdict,
       coalesce(i.seq, n.seq, c.seq) AS winner_seq
FROM fit c
LEFT JOIN claims i ON i.won AND i.customer_id = c.customer_id AND i.seq < c.seq
LEFT JOIN claims n ON n.won AND n.national_id = c.national_id AND n.seq < c.seq
"""

DEDUPLICATED_TRANSACTIONS = f"""
SELECT seq, transaction_id,
       CASE WHEN seq = winner_seq THEN 'KEPT'
            WHEN seq > winner_seq THEN 'DUPLICATE' ELSE 'ORPHAN' END AS verdict,
       winner_seq
FROM (
    SELECT *, min(seq) FILTER (is_sound) OVER (PARTITION BY transaction_id) AS winner_seq
    FROM (
        SELECT *, from_account_id IN {_all_ids_sql("accounts")}
                  AND to_account_id IN {_all_ids_sql("accounts")}
                  AND device_id IN {_all_ids_sql("devices")} AS is_sound
        FROM staged_transactions
        WHERE transaction_id != 0 AND from_account_id != 0 AND to_account_id != 0 AND device_id != 0
    )
)
"""

KEY_CONFLICTS = union(
    f"""SELECT '{spec.name}' AS table_name, {spec.id} AS id, count(*) AS row_count,
               count(DISTINCT row({", ".join(spec.columns)})) AS version_count,
               min(seq) AS first_seq, max(seq) AS last_seq,
               {_concat_matching_names_sql((c, f"count(DISTINCT [{c}]) > 1") for c in spec.columns)}
                   AS differing_fields
        FROM staged_{spec.name} WHERE {spec.id} != 0 GROUP BY {spec.id} HAVING count(*) > 1"""
    for spec in STAGED_SPECS
)

COLUMN_PROFILES = union(
    f"""SELECT '{spec.name}' AS table_name, run_date, '{f.name}' AS field, count(*) AS row_count,
               count(*) - count({f.name}) AS null_count,
               count(*) FILTER ({trim_sql(f.name + "::VARCHAR")} = if({f.kind is FieldType.ID}, '0', ''))
                   AS blank_count,
               count(DISTINCT {f.name}) AS distinct_count,
               (max(length({f.name}::VARCHAR)) FILTER ({f.kind is FieldType.TEXT}))::INT AS max_length
        FROM staged_{spec.name} GROUP BY run_date"""
    for spec in STAGED_SPECS
    for f in spec.fields
)

LATE_ARRIVALS = """
SELECT table_name, run_date, (run_date - ts::DATE)::INT AS days_late, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, run_date) AS share,
       sum(amount) AS total_amount
FROM (
    SELECT 'transactions' AS table_name, run_date, ts, coalesce(amount, 0) AS amount
    FROM staged_transactions
    UNION ALL SELECT 'auth_logs', run_date, ts, NULL FROM staged_auth_logs
) GROUP BY 1, 2, 3
"""

_PARENT_ARRIVALS = union(
    f"""SELECT '{spec.name}' AS table_name, seq, run_date,
               (SELECT coalesce(min(p.run_date), 'infinity') FROM staged_{f.parent} p
                WHERE p.{SPECS_BY_NAME[f.parent].id} = c.{f.name}) AS arrival
        FROM staged_{spec.name} c
        WHERE {" AND ".join(f"{other.name} != 0" for other in spec.references)}
          AND {f.name} NOT IN (SELECT {SPECS_BY_NAME[f.parent].id} FROM stored_{f.parent})"""
    for spec in _CHILD_SPECS
    for f in spec.references
)
EARLY_ARRIVALS = f"""
SELECT table_name, seq, run_date, count(*)::INT AS awaited_references,
       nullif(max(arrival), 'infinity') AS release_date,
       (release_date - run_date)::INT AS days_waited
FROM ({_PARENT_ARRIVALS}) WHERE arrival > run_date GROUP BY 1, 2, 3
"""


def table_validation_ctes(spec: TableSpec, literal: bool = False) -> str:
    """Common tables that lead from `new_<table>` and `old_<table>` to `judged_<table>`.

    New rows have a `folder_id`, and each folder is a batch.
    """
    table = spec.name

    def first_of(cases: Iterable[tuple[str, str, str]]) -> str:
        whens = " ".join(f"WHEN {test} THEN {finding}" for test, *finding in cases)
        return f"CASE {whens} END" if whens else "NULL::VARCHAR[]"

    unfit, orphan = [], []
    for f in spec.keys:
        nothing = "0" if f.kind is FieldType.ID else "''"
        unfit.append((f"coalesce({f.name}, {nothing}) = {nothing}", "MISSING", f.name))
        unfit += [(f"NOT {_IS_TWELVE_DIGITS}", "FORMAT", f.name)] if f.pattern else []
    for f in spec.references:
        parent, own = f.parent, SPECS_BY_NAME[f.parent].id
        lacks = f"""NOT EXISTS (FROM judged_{parent} p
            WHERE p.folder_id = c.folder_id AND p.{own} = c.{f.name}
              AND (p.verdict = 'CLEAN' OR {literal} AND p.verdict = 'EXISTS'))
            AND ({literal} OR c.{f.name} NOT IN (SELECT {own} FROM old_{parent}))"""
        is_bare = f"NOT EXISTS (FROM judged_{parent} WHERE verdict NOT IN ('MISSING', 'FORMAT'))"
        orphan += [(is_bare, "NO_PARENT", f.name)] if literal else []
        orphan.append((lacks, "ORPHAN", f.name))

    keys = [f.name for f in spec.unique_keys]
    earlier = f"FROM claims_{table} w WHERE won AND w.folder_id = c.folder_id AND w.seq < c.seq"
    duplicate = [
        (f"EXISTS ({earlier} AND w.{k} = c.{k})", "DUPLICATE", k) for k in keys
    ]
    exists = [(f"c.{k} IN (SELECT {k} FROM old_{table})", "EXISTS", k) for k in keys]
    values = [
        f"{trim_sql(f.name)} AS {f.name}" for f in spec.keys if f.kind is FieldType.TEXT
    ]
    sound = f"marked_{table} WHERE unfit IS NULL AND orphan IS NULL"
    finding = f"coalesce(unfit, {first_of(duplicate)}, orphan, {first_of(exists)})"
    return f"""
    marked_{table} AS MATERIALIZED (
        SELECT *, {first_of(unfit)} AS unfit, {first_of(orphan)} AS orphan
        FROM (SELECT * REPLACE ({", ".join(values) or "seq AS seq"}) FROM new_{table}) c
    ),
    {_dedup_cte(f"claims_{table}", sound, keys)},
    judged_{table} AS MATERIALIZED (
        SELECT *, coalesce(finding[1], 'CLEAN') AS verdict, finding[2] AS field
        FROM (SELECT *, {finding} AS finding FROM marked_{table} c)
    )"""


def batch_validation_ctes(literal: bool = False) -> str:
    return ",".join(table_validation_ctes(spec, literal) for spec in STAGED_SPECS)


STORED_AS_OLD = ", ".join(
    f"old_{spec.name} AS (FROM stored_{spec.name})" for spec in STAGED_SPECS
)
STAGED_AS_NEW = ", ".join(
    f"new_{spec.name} AS (SELECT 0 AS folder_id, * FROM staged_{spec.name})"
    for spec in STAGED_SPECS
)
_WITH_VALIDATION = (
    f"WITH RECURSIVE {STORED_AS_OLD}, {STAGED_AS_NEW}, {batch_validation_ctes()}"
)

_VERDICTS = union(
    f"SELECT '{spec.name}' AS table_name, seq, verdict, field FROM judged_{spec.name}"
    for spec in STAGED_SPECS
)
VERDICTS = f"{_WITH_VALIDATION} {_VERDICTS}"

_LITERAL_VERDICTS = union(f"""SELECT '{spec.name}' AS table_name, seq, verdict, field,
               bool_and(verdict = 'CLEAN') OVER (PARTITION BY {", ".join(spec.columns)}) AS is_kept
        FROM judged_{spec.name}""" for spec in STAGED_SPECS)
LITERAL_VERDICTS = f"""
WITH RECURSIVE {STORED_AS_OLD}, {STAGED_AS_NEW}, {batch_validation_ctes(literal=True)} {_LITERAL_VERDICTS}
"""

USERNAME_VERDICTS = f"""
WITH RECURSIVE new_customers AS (SELECT 0 AS folder_id, * FROM staged_customers),
old_customers AS (
    SELECT customer_id, {_NATIONAL_ID} AS national_id, {trim_sql("username")} AS username
    FROM stored_customers
), {table_validation_ctes(SPECS_BY_NAME["customers"].with_unique_key("username"))}
SELECT seq, verdict, field FROM judged_customers
"""

_ORPHANS = union(
    f"""SELECT '{spec.name}' AS table_name, seq, '{f.parent}' AS parent_table,
               {f.name} AS missing_id
        FROM judged_{spec.name} WHERE verdict = 'ORPHAN' AND field = '{f.name}'"""
    for spec in _CHILD_SPECS
    for f in spec.references
)
_FIRST_PARENT_ROWS = union(
    f"""SELECT '{spec.name}' AS parent_table, {spec.id} AS missing_id, min(seq) AS parent_seq,
               arg_min(verdict, seq) AS parent_verdict FROM judged_{spec.name} GROUP BY {spec.id}"""
    for spec in _PARENT_SPECS
)
_WITH_ORPHANS = f"""{_WITH_VALIDATION},
orphans AS ({_ORPHANS}),
parents AS ({_FIRST_PARENT_ROWS}),
unresolved AS (
    SELECT table_name, parent_table, missing_id, count(*) AS row_count, min(seq) AS first_seq,
           count(parent_seq) > 0 AS was_delivered
    FROM orphans LEFT JOIN parents USING (parent_table, missing_id) GROUP BY ALL
)"""

UNRESOLVED_REFERENCES = f"{_WITH_ORPHANS} FROM unresolved"

ROOT_CAUSES = f"""{_WITH_ORPHANS},
steps AS (
    SELECT *, 1 AS depth FROM orphans
    UNION ALL
    SELECT s.table_name, s.seq, o.parent_table, o.missing_id, s.depth + 1
    FROM steps s JOIN parents p USING (parent_table, missing_id)
    JOIN orphans o ON o.table_name = p.parent_table AND o.seq = p.parent_seq
)
SELECT table_name, seq, parent_table AS root_table, missing_id AS root_id, parent_seq AS root_seq,
       coalesce(parent_verdict, 'ABSENT') AS root_verdict, depth
FROM steps LEFT JOIN parents USING (parent_table, missing_id)
WHERE parent_verdict IS DISTINCT FROM 'ORPHAN'
"""

QUALITY_SUMMARY = f"""{_WITH_ORPHANS}, verdicts AS ({_VERDICTS})
SELECT t.table_name, count(verdict) AS total_rows,
       count(*) FILTER (verdict = 'CLEAN') AS clean_rows,
       count(*) FILTER (verdict = 'MISSING') AS missing_rows,
       count(*) FILTER (verdict = 'FORMAT') AS format_rows,
       count(*) FILTER (verdict = 'DUPLICATE') AS duplicate_rows,
       count(*) FILTER (verdict = 'ORPHAN') AS orphan_rows,
       count(*) FILTER (verdict = 'EXISTS') AS exists_rows,
       total_rows - clean_rows + any_value(unresolved_ids) AS issue_count,
       issue_count = 0 AS passed
FROM (
    SELECT *, (SELECT count(*) FROM unresolved u WHERE n.table_name IN (u.table_name, 'all'))
                  AS unresolved_ids
    FROM unnest({[*(spec.name for spec in STAGED_SPECS), "all"]}) n(table_name)
) t LEFT JOIN verdicts v ON t.table_name IN (v.table_name, 'all')
GROUP BY t.table_name
"""

_MESSAGES = union(
    f"""SELECT '{spec.name}' AS table_name, seq, verdict AS issue,
               CASE verdict
                   WHEN 'MISSING' THEN 'NULL/missing {f.delivered} in {spec.name}'
                   WHEN 'FORMAT' THEN 'Invalid {f.delivered} format: ' || {f.name}
                   WHEN 'DUPLICATE' THEN 'Duplicate {f.delivered}: ' || {f.name}
                   WHEN 'ORPHAN' THEN 'Invalid foreign key {f.delivered}: ' || {f.name}
                                      || ' not found in {SPECS_BY_NAME[f.parent or spec.name].title}'
                   ELSE '{f.delivered} exists in database table {spec.title}: ' || {f.name}
               END AS message
        FROM judged_{spec.name} WHERE field = '{f.name}'"""
    for spec in STAGED_SPECS
    for f in spec.keys
)
QUALITY_ISSUES = f"""{_WITH_ORPHANS} {_MESSAGES}
UNION ALL
SELECT table_name, first_seq, 'UNRESOLVED',
       CASE parent_table WHEN 'customers' THEN 'Foreign key CustomerID not found in DB: Customer'
                         WHEN 'devices' THEN 'Foreign key DeviceID not found in DB: Device'
                         ELSE 'Foreign key AccountID not found in DB: Account' END
FROM unresolved
"""
