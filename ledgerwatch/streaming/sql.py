"""DuckDB reference queries that the tests compare with the final output of the streaming jobs."""

UNIQUE_TRANSACTIONS = """
SELECT transaction_id, * EXCLUDE (transaction_id, run_date)
FROM staged_transactions ANTI JOIN stored_transactions USING (transaction_id)
WHERE transaction_id != 0 QUALIFY seq = min(seq) OVER (PARTITION BY transaction_id)
"""

HOURLY_SUCCESS_RATES = """
SELECT date_trunc('hour', ts) AS hour_start, auth_method, count(*) AS attempt_count,
       count(*) FILTER (auth_status = 'SUCCESS') AS success_count,
       100 * success_count / attempt_count AS success_rate, success_rate >= 90 AS meets_target
FROM staged_auth_logs WHERE ts IS NOT NULL AND auth_method IS NOT NULL GROUP BY 1, 2
"""

LIVE_TIMELINE = """
SELECT ts::DATE AS txn_date, count(amount) AS txn_count, coalesce(sum(amount), 0) AS total_amount
FROM (FROM stored_transactions UNION ALL BY NAME FROM staged_transactions)
WHERE ts IS NOT NULL GROUP BY ALL
"""

RECENT_LOGINS = """
SELECT t.seq, transaction_id, t.device_id, count(l.ts) > 0 AS has_login, max(l.ts) AS last_login_at
FROM staged_transactions t LEFT JOIN staged_auth_logs l
    ON l.device_id = t.device_id AND auth_status = 'SUCCESS'
    AND l.ts BETWEEN t.ts - INTERVAL 15 MINUTES AND t.ts
WHERE t.ts IS NOT NULL AND t.device_id != 0 GROUP BY ALL
"""
