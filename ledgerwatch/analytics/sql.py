"""What the exact reporting queries return, stated in DuckDB SQL. The tests compare the two."""

from ledgerwatch.quality.sql import union
from ledgerwatch.schema import SPECS_BY_NAME

ROW_COUNTS = union(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM stored_{name}"
    for name in SPECS_BY_NAME
)

DEVICE_COUNT_DISTRIBUTION = """
SELECT device_count, count(*) AS customer_count
FROM (SELECT count(*) AS device_count FROM stored_devices
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
GROUP BY ALL ORDER BY device_count
"""

VERIFICATION_SHARES = """
SELECT if(is_verified, 'Verified', 'Not Verified') AS status, count(*) AS device_count,
       count(*) / sum(count(*)) OVER () AS share
FROM stored_devices WHERE is_verified IS NOT NULL GROUP BY 1 ORDER BY device_count DESC, status
"""

ACCOUNT_TYPE_SHARES = """
SELECT account_type, count(*) AS account_count, count(*) / sum(count(*)) OVER () AS share
FROM stored_accounts WHERE account_type IS NOT NULL
GROUP BY 1 ORDER BY account_count DESC, account_type
"""

AUTH_METHOD_COUNTS = """
SELECT auth_method, count(*) AS attempt_count FROM stored_auth_logs WHERE auth_method IS NOT NULL
GROUP BY 1 ORDER BY attempt_count DESC, auth_method
"""

_ACCOUNTS_WITH_FENCES = """(
    SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
           balance BETWEEN low_fence AND high_fence AS is_inside
    FROM stored_accounts JOIN (
        SELECT account_type, quantile_cont(balance::DECIMAL(24, 4), 0.25) AS q1,
               quantile_cont(balance::DECIMAL(24, 4), 0.5) AS median,
               quantile_cont(balance::DECIMAL(24, 4), 0.75) AS q3
        FROM stored_accounts GROUP BY ALL
    ) USING (account_type) WHERE balance IS NOT NULL
)"""

BALANCE_BOX_STATS = f"""
SELECT account_type, count(*) AS account_count, q1::DOUBLE AS q1, median::DOUBLE AS median,
       q3::DOUBLE AS q3, min(balance) FILTER (is_inside) AS lower_whisker,
       max(balance) FILTER (is_inside) AS upper_whisker,
       count(*) FILTER (NOT is_inside) AS outlier_count
FROM {_ACCOUNTS_WITH_FENCES} GROUP BY ALL
"""

BALANCE_OUTLIERS = f"""
SELECT account_id, account_type, balance, if(balance < low_fence, 'LOW', 'HIGH') AS side,
       if(side = 'LOW', low_fence, high_fence)::DOUBLE AS fence
FROM {_ACCOUNTS_WITH_FENCES} WHERE NOT is_inside
"""

AMOUNT_HISTOGRAM = """
WITH bins AS (
    SELECT unnest(range(1, if(lo = hi, 2, 31)))::INT AS bin, lo, hi
    FROM (SELECT min(amount)::DECIMAL(24, 2) AS lo, max(amount)::DECIMAL(24, 2) AS hi
          FROM stored_transactions)
    WHERE lo IS NOT NULL
)
SELECT bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_low, lo + bin * (hi - lo) / 30 AS bin_high,
       count(amount) AS txn_count
FROM bins LEFT JOIN stored_transactions
    ON 30 * (amount - lo) >= (bin - 1) * (hi - lo)
    AND (30 * (amount - lo) < bin * (hi - lo) OR bin = 30 OR lo = hi)
GROUP BY ALL
"""

DAILY_TOTALS = """
SELECT ts::DATE AS txn_date, count(amount) AS txn_count, coalesce(sum(amount), 0) AS total_amount
FROM stored_transactions WHERE ts IS NOT NULL GROUP BY ALL ORDER BY txn_date
"""

SUCCESS_GAUGE = """
SELECT count(*) AS attempt_count, count(*) FILTER (auth_status = 'SUCCESS') AS success_count,
       if(attempt_count = 0, 0, 100 * success_count / attempt_count) AS success_rate,
       CASE WHEN success_rate < 50 THEN '0-50'
            WHEN success_rate < 80 THEN '50-80' ELSE '80-100' END AS band,
       success_rate >= 90 AS meets_target
FROM stored_auth_logs
"""

_PANELS = [
    ("table_counts", ROW_COUNTS, "table_name", "row_count"),
    (
        "devices_per_customer",
        DEVICE_COUNT_DISTRIBUTION,
        "device_count",
        "customer_count",
    ),
    ("device_verification", VERIFICATION_SHARES, "status", "device_count share"),
    ("account_type_mix", ACCOUNT_TYPE_SHARES, "account_type", "account_count share"),
    (
        "balance_box_stats",
        BALANCE_BOX_STATS,
        "account_type",
        "account_count q1 median q3",
    ),
    (
        "balance_box_stats",
        BALANCE_BOX_STATS,
        "account_type",
        "lower_whisker upper_whisker outlier_count",
    ),
    ("amount_histogram", AMOUNT_HISTOGRAM, "bin", "bin_low bin_high txn_count"),
    ("daily_transactions", DAILY_TOTALS, "txn_date", "txn_count total_amount"),
    ("auth_method_usage", AUTH_METHOD_COUNTS, "auth_method", "attempt_count"),
    (
        "auth_success_rate",
        SUCCESS_GAUGE,
        "'all'",
        "attempt_count success_count success_rate",
    ),
]
DASHBOARD_METRICS = union(
    f"""SELECT '{panel}' AS panel, {label}::VARCHAR AS label, '{measure}' AS measure,
               {measure}::DOUBLE AS value FROM ({figures}) WHERE {measure} IS NOT NULL"""
    for panel, figures, label, measures in _PANELS
    for measure in measures.split()
)

RISK_PROFILES = """
SELECT c.customer_id, d.*, a.*, t.*, l.*, r.*
FROM stored_customers c,
LATERAL (SELECT count(*) AS device_count,
                count(*) FILTER (is_verified IS NOT TRUE) AS unverified_devices
         FROM stored_devices WHERE customer_id = c.customer_id) d,
LATERAL (SELECT count(*) AS account_count, coalesce(sum(balance), 0) AS total_balance
         FROM stored_accounts WHERE customer_id = c.customer_id) a,
LATERAL (SELECT count(*) AS sent_count, coalesce(sum(amount), 0) AS sent_amount,
                max(ts) AS last_sent_at
         FROM stored_transactions JOIN stored_accounts ON account_id = from_account_id
         WHERE customer_id = c.customer_id) t,
LATERAL (SELECT count(*) AS login_count, count(*) FILTER (auth_status = 'FAIL') AS failed_logins
         FROM stored_auth_logs WHERE customer_id = c.customer_id) l,
LATERAL (SELECT count(*) AS alert_count, count(*) FILTER (alert_level = 'HIGH') AS high_alerts
         FROM stored_alerts WHERE customer_id = c.customer_id) r
"""

REVIEW_CASES = """
SELECT cases.*, amount, ts, a.customer_id, c.name AS customer_name, a.status AS account_status,
       device_type
FROM (
    SELECT transaction_id, count(*) AS alert_count,
           string_agg(DISTINCT alert_type, ',' ORDER BY alert_type) AS alert_types,
           count(*) FILTER (alert_level = 'HIGH') > 0 AS has_high,
           min(created_at) AS first_raised_at
    FROM stored_alerts WHERE transaction_id IS NOT NULL GROUP BY transaction_id
) cases
LEFT JOIN stored_transactions t USING (transaction_id)
LEFT JOIN stored_accounts a ON a.account_id = t.from_account_id
LEFT JOIN stored_customers c ON c.customer_id = a.customer_id
LEFT JOIN stored_devices d ON d.device_id = t.device_id
"""

DAILY_ALERT_RATES = """
SELECT ts::DATE AS txn_date, alert_type, count(*) AS txn_count,
       count(a.transaction_id) AS alerted_count,
       coalesce(sum(amount) FILTER (a.transaction_id IS NOT NULL), 0) AS alerted_amount,
       alerted_count / txn_count AS alert_rate
FROM (
    SELECT *, unnest((SELECT list(DISTINCT alert_type) FROM stored_alerts)) AS alert_type
    FROM stored_transactions WHERE ts IS NOT NULL
) t
LEFT JOIN (SELECT DISTINCT transaction_id, alert_type FROM stored_alerts) a
    USING (transaction_id, alert_type)
GROUP BY 1, 2
"""

TOP_ALERTED_CUSTOMERS = """
SELECT alert_type,
       (row_number() OVER (PARTITION BY alert_type
            ORDER BY alerted_count DESC, alerted_amount DESC, customer_id))::INT AS place,
       customer_id, alerted_count, alerted_amount
FROM (
    SELECT alert_type, customer_id, count(*) AS alerted_count,
           coalesce(sum(amount), 0) AS alerted_amount
    FROM (SELECT DISTINCT alert_type, customer_id, transaction_id FROM stored_alerts)
    LEFT JOIN stored_transactions USING (transaction_id)
    WHERE customer_id IS NOT NULL AND transaction_id IS NOT NULL GROUP BY ALL
) QUALIFY place <= 100
"""
