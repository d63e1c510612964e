"""What the risk queries return, stated in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from ledgerwatch.quality.sql import STAGED_AS_NEW, STORED_AS_OLD, trim_sql


def _format_money_sql(amount: str) -> str:
    to_even = f"if(abs({amount}) % 2 = 0.5, trunc({amount}), round({amount}))"
    return f"format('{{:,}}', {to_even}::HUGEINT)"


def enrichment_ctes(literal: bool = False) -> str:
    """Common tables that lead from the `audited_*` and `old_*` tables to `enriched`."""
    return f"""
    owners AS (
        SELECT account_id, customer_id FROM (
            SELECT account_id, customer_id, seq FROM audited_accounts
            UNION ALL SELECT account_id, customer_id, NULL FROM old_accounts WHERE NOT {literal}
        ) QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC NULLS LAST) = 1
    ),
    methods AS (
        SELECT customer_id, device_id, arg_max(auth_method, seq) AS method
        FROM audited_auth_logs
        WHERE auth_status = 'SUCCESS' AND auth_method != '' AND device_id != 0 GROUP BY ALL
    ),
    verified AS (
        (SELECT device_id FROM audited_devices
         QUALIFY seq = max(seq) OVER (PARTITION BY device_id) AND is_verified)
        UNION SELECT device_id FROM old_devices WHERE is_verified
    ),
    enriched AS MATERIALIZED (
        SELECT t.seq, t.transaction_id, o.customer_id, t.device_id,
               coalesce(t.amount, 0) AS amount, t.ts::DATE AS txn_date,
               coalesce(if({literal}, method, upper(method)), 'PASSWORD') AS auth_method,
               coalesce(v.device_id != 0, false) AS device_verified,
               coalesce(s.spend, 0) AS stored_spend
        FROM audited_transactions t
        JOIN owners o ON o.account_id = t.from_account_id
        LEFT JOIN methods m ON m.customer_id = o.customer_id AND m.device_id = t.device_id
        LEFT JOIN verified v ON v.device_id = t.device_id
        LEFT JOIN (SELECT from_account_id, ts::DATE AS day, sum(amount) AS spend
                   FROM old_transactions GROUP BY ALL) s
            ON s.from_account_id = t.from_account_id AND s.day = t.ts::DATE
        WHERE o.account_id != 0 AND o.customer_id != 0
    )"""


DAILY_TOTALS = """
    totals AS (
        SELECT *, count(*) OVER day AS running_count, sum(amount) OVER day AS running_amount,
               sum(amount) OVER day + stored_spend AS daily_total,
               bool_or(auth_method IN ('BIOMETRIC', 'OTP')) OVER day AS strong_auth_seen
        FROM enriched WINDOW day AS (PARTITION BY customer_id, txn_date ORDER BY seq)
    )"""

RAISED_ALERTS = f"""
    raised AS (
        SELECT *, 'HIGH_VALUE_NO_STRONG_AUTH' AS alert_type, 'HIGH' AS alert_level,
               'Transaction ' || {_format_money_sql("amount")} || ' VND without strong auth'
                   AS description
        FROM totals WHERE amount > 10000000 AND auth_method != 'BIOMETRIC'
        UNION ALL
        SELECT *, 'UNVERIFIED_DEVICE', 'MEDIUM', 'Transaction from unverified device'
        FROM totals WHERE NOT device_verified
        UNION ALL
        SELECT *, 'DAILY_LIMIT_NO_STRONG_AUTH', 'HIGH',
               'Daily total ' || {_format_money_sql("daily_total")} || ' VND without strong auth'
        FROM totals WHERE daily_total > 20000000 AND NOT strong_auth_seen
    )"""

_ALL_AUDITED = ", ".join(
    f"audited_{name} AS (FROM new_{name})"
    for name in ("accounts", "devices", "transactions", "auth_logs")
)
_INPUT_CTES = f"{STORED_AS_OLD}, {STAGED_AS_NEW}, {_ALL_AUDITED}"
_WITH_AUDIT = (
    f"WITH {_INPUT_CTES}, {enrichment_ctes()}, {DAILY_TOTALS}, {RAISED_ALERTS}"
)
_ALERT_COLUMNS = (
    "seq, alert_type, transaction_id, customer_id, alert_level, description"
)

LATEST_LOGINS = """
SELECT customer_id, device_id, seq AS last_seq, auth_method, ts,
       count(*) OVER (PARTITION BY customer_id, device_id) AS success_count
FROM staged_auth_logs
WHERE auth_status = 'SUCCESS' AND customer_id != 0 AND device_id != 0 AND auth_method != ''
QUALIFY seq = max(seq) OVER (PARTITION BY customer_id, device_id)
"""

DAILY_SPEND = """
SELECT from_account_id AS account_id, ts::DATE AS txn_date, count(*) AS txn_count,
       coalesce(sum(amount), 0) AS total_amount
FROM stored_transactions WHERE from_account_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""

ENRICHED_TRANSACTIONS = f"{_WITH_AUDIT} SELECT * EXCLUDE (device_id) FROM enriched"

RUNNING_SPEND = f"""{_WITH_AUDIT}
SELECT seq, customer_id, txn_date, running_count, running_amount, strong_auth_seen FROM totals
"""

HIGH_VALUE_ALERTS = f"""{_WITH_AUDIT}
SELECT seq, transaction_id, customer_id, amount, alert_type, alert_level, description
FROM raised WHERE alert_type = 'HIGH_VALUE_NO_STRONG_AUTH'
"""

UNVERIFIED_DEVICE_ALERTS = f"""{_WITH_AUDIT}
SELECT seq, transaction_id, customer_id, device_id, alert_type, alert_level, description
FROM raised WHERE alert_type = 'UNVERIFIED_DEVICE'
"""

DAILY_LIMIT_ALERTS = f"""{_WITH_AUDIT}
SELECT seq, transaction_id, customer_id, daily_total, alert_type, alert_level, description
FROM raised WHERE alert_type = 'DAILY_LIMIT_NO_STRONG_AUTH'
"""

DAILY_LIMIT_TOTALS = f"""{_WITH_AUDIT}
SELECT seq, transaction_id, customer_id, txn_date, daily_total
FROM raised WHERE alert_type = 'DAILY_LIMIT_NO_STRONG_AUTH'
"""

ALERTS = f"{_WITH_AUDIT} SELECT {_ALERT_COLUMNS} FROM raised"

SINGLE_TRANSACTION_ALERTS = f"{ALERTS} WHERE alert_type != 'DAILY_LIMIT_NO_STRONG_AUTH'"

LITERAL_ALERTS = f"""
WITH RECURSIVE {_INPUT_CTES}, {enrichment_ctes(literal=True)},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER past AS step,
           bool_or(auth_method IN ('BIOMETRIC', 'OTP')) OVER past AS strong_auth_seen
    FROM enriched WINDOW past AS (PARTITION BY customer_id ORDER BY seq)
),
carried AS (
    SELECT DISTINCT customer_id, 1::BIGINT AS step, 0::DECIMAL(38, 2) AS so_far FROM numbered
    UNION ALL
    SELECT customer_id, step + 1,
           so_far + amount + if(so_far + amount + stored_spend > 20000000, 0, amount)
    FROM carried JOIN numbered USING (customer_id, step) WHERE NOT strong_auth_seen
),
totals AS (
    SELECT *, so_far + amount + stored_spend AS daily_total
    FROM numbered LEFT JOIN carried USING (customer_id, step)
), {RAISED_ALERTS}
SELECT {_ALERT_COLUMNS} FROM raised
"""

MODE_DIFFERENCES = f"""
SELECT seq, alert_type, coalesce(c.transaction_id, l.transaction_id) AS transaction_id,
       coalesce(c.customer_id, l.customer_id) AS customer_id,
       if(l.seq IS NULL, 'CURRENT', 'LITERAL') AS raised_by
FROM ({ALERTS}) c FULL JOIN ({LITERAL_ALERTS}) l USING (seq, alert_type)
WHERE c.seq IS NULL OR l.seq IS NULL
"""

RULE_OVERLAP = f"""{_WITH_AUDIT}
SELECT list_contains(types, 'HIGH_VALUE_NO_STRONG_AUTH') AS high_value,
       list_contains(types, 'UNVERIFIED_DEVICE') AS unverified_device,
       list_contains(types, 'DAILY_LIMIT_NO_STRONG_AUTH') AS daily_limit,
       count(*) AS txn_count, count(DISTINCT customer_id) AS customer_count,
       sum(len(types))::BIGINT AS violation_count, sum(amount) AS total_amount
FROM (SELECT *, coalesce((SELECT list(alert_type) FROM raised r WHERE r.seq = e.seq), []) AS types
      FROM enriched e)
GROUP BY ALL
"""

ALERTS_BY_LIMIT = f"""{_WITH_AUDIT},
limits AS (SELECT unnest([5, 10, 20, 50, 100])::BIGINT * 1000000 AS limit_amount)
SELECT 'HIGH_VALUE_NO_STRONG_AUTH' AS alert_type, limit_amount, count(seq) AS alert_count,
       count(DISTINCT customer_id) AS customer_count
FROM limits LEFT JOIN totals ON amount > limit_amount AND auth_method != 'BIOMETRIC' GROUP BY ALL
UNION ALL
SELECT 'DAILY_LIMIT_NO_STRONG_AUTH', limit_amount, count(seq), count(DISTINCT customer_id)
FROM limits LEFT JOIN totals ON daily_total > limit_amount AND NOT strong_auth_seen GROUP BY ALL
"""

_TRANSACTIONS_WITH_SENDER = """(
    SELECT t.*, a.customer_id FROM stored_transactions t
    JOIN stored_accounts a ON a.account_id = t.from_account_id AND a.customer_id IS NOT NULL
)"""
_SUCCESSFUL_LOGINS = (
    "(FROM stored_auth_logs WHERE auth_status = 'SUCCESS' AND auth_method != '')"
)

MISSED_ALERTS = f"""
WITH methods AS (
    SELECT customer_id, device_id,
           upper(last(auth_method ORDER BY ts NULLS FIRST, auth_id)) AS method
    FROM {_SUCCESSFUL_LOGINS} GROUP BY ALL
),
totals AS (
    SELECT transaction_id, t.customer_id, coalesce(t.amount, 0) AS amount,
           coalesce(method, 'PASSWORD') AS auth_method,
           coalesce(is_verified, false) AS device_verified,
           if(ts IS NULL, NULL, sum(t.amount) OVER day) AS daily_total,
           coalesce(bool_or(method IN ('BIOMETRIC', 'OTP')) OVER day, false) AS strong_auth_seen
    FROM {_TRANSACTIONS_WITH_SENDER} t
    LEFT JOIN methods USING (customer_id, device_id) LEFT JOIN stored_devices USING (device_id)
    WHERE t.customer_id != 0
    WINDOW day AS (PARTITION BY t.customer_id, ts::DATE ORDER BY ts, transaction_id)
), {RAISED_ALERTS}
SELECT transaction_id, alert_type, customer_id, alert_level
FROM raised ANTI JOIN stored_alerts USING (transaction_id, alert_type)
"""

LOGINS_AT_TRANSACTION_TIME = f"""
SELECT transaction_id, t.customer_id, auth_id,
       coalesce(upper(l.auth_method), 'PASSWORD') AS auth_method,
       (epoch_us(t.ts) - epoch_us(l.ts)) // 1000000 AS seconds_since_login
FROM {_TRANSACTIONS_WITH_SENDER} t LEFT JOIN {_SUCCESSFUL_LOGINS} l
    ON l.customer_id = t.customer_id AND l.device_id = t.device_id AND l.ts <= t.ts
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY l.ts DESC, auth_id DESC) = 1
"""

FOREIGN_DEVICE_TRANSACTIONS = f"""
SELECT transaction_id, t.customer_id, device_id, d.customer_id AS device_owner_id,
       coalesce(is_verified, false) AS device_verified, amount
FROM {_TRANSACTIONS_WITH_SENDER} t JOIN stored_devices d USING (device_id) WHERE d.customer_id != t.customer_id
"""

INACTIVE_ACCOUNT_ACTIVITY = """
SELECT account_id, customer_id, upper(status) AS status,
       count(*) FILTER (is_sent) AS sent_count,
       coalesce(sum(amount) FILTER (is_sent), 0) AS sent_amount,
       count(*) FILTER (NOT is_sent) AS received_count,
       coalesce(sum(amount) FILTER (NOT is_sent), 0) AS received_amount, max(ts) AS last_txn_at
FROM stored_accounts JOIN (
    SELECT from_account_id AS account_id, true AS is_sent, amount, ts FROM stored_transactions
    UNION ALL SELECT to_account_id, false, amount, ts FROM stored_transactions
) USING (account_id)
WHERE upper(status) IN ('FROZEN', 'CLOSED') GROUP BY ALL
"""

SPLIT_PAYMENTS = f"""
SELECT transaction_id, customer_id, ts, count(*) OVER day AS window_count,
       sum(amount) OVER day AS window_amount
FROM {_TRANSACTIONS_WITH_SENDER} WHERE ts IS NOT NULL AND amount > 0 AND amount <= 10000000
WINDOW day AS (PARTITION BY customer_id ORDER BY epoch_us(ts) RANGE 86399999999 PRECEDING)
QUALIFY window_amount > 20000000
"""

FAILED_LOGIN_STREAKS = """
SELECT first(auth_id ORDER BY place) AS first_auth_id, customer_id, device_id,
       count(*) AS fail_count, min(ts) AS started_at, max(ts) AS ended_at,
       coalesce(bool_or(next_status = 'SUCCESS'), false) AS followed_by_success
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY customer_id, device_id ORDER BY place) AS gap
    FROM (
        SELECT *, row_number() OVER pair AS place, lead(auth_status) OVER pair AS next_status
        FROM stored_auth_logs
        WHERE customer_id IS NOT NULL AND device_id IS NOT NULL AND ts IS NOT NULL
        WINDOW pair AS (PARTITION BY customer_id, device_id ORDER BY ts, auth_id)
    ) WHERE auth_status = 'FAIL'
) GROUP BY customer_id, device_id, gap HAVING count(*) >= 3
"""

_CONNECTED_COMPONENTS_CTES = """
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM ties a JOIN ties b USING (shared) WHERE a.customer_id != b.customer_id
),
reached AS (
    SELECT one AS customer_id, one AS origin FROM links
    UNION SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other
),
members AS (
    SELECT customer_id, min(origin) AS group_id,
           count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY customer_id
)"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE ties AS (
    SELECT customer_id, nullif({trim_sql("national_id")}, '') AS shared
    FROM (FROM staged_customers UNION ALL BY NAME FROM stored_customers) WHERE customer_id != 0
), {_CONNECTED_COMPONENTS_CTES}
SELECT customer_id, group_id AS cluster_id, group_size AS cluster_size,
       customer_id IN (SELECT customer_id FROM stored_customers) AS is_stored
FROM members
"""

DEVICE_GROUPS = f"""
WITH RECURSIVE ties AS (
    SELECT customer_id, device_id AS shared FROM stored_devices
    UNION SELECT customer_id, device_id FROM stored_auth_logs
    UNION SELECT customer_id, device_id FROM {_TRANSACTIONS_WITH_SENDER}
), {_CONNECTED_COMPONENTS_CTES}
SELECT *, (SELECT count(DISTINCT shared) FROM ties a JOIN ties b USING (shared)
           WHERE a.customer_id = m.customer_id AND b.customer_id != a.customer_id) AS shared_devices
FROM members m
"""

REACHABLE_ACCOUNTS = """
WITH RECURSIVE large AS (
    SELECT *, EXISTS (FROM stored_alerts a
                      WHERE a.transaction_id = t.transaction_id AND alert_level = 'HIGH') AS alerted
    FROM stored_transactions t
    WHERE amount > 10000000 AND ts IS NOT NULL AND from_account_id != to_account_id
),
chained AS (
    FROM large WHERE alerted
    UNION SELECT n.* FROM chained c JOIN large n
        ON n.from_account_id = c.to_account_id AND n.ts > c.ts
)
SELECT to_account_id AS account_id, ts AS reached_at, transaction_id AS via_transaction_id,
       alerted AS is_direct
FROM chained QUALIFY row_number() OVER (PARTITION BY to_account_id ORDER BY ts, transaction_id) = 1
"""
