"""What the amount baselines flag, stated in DuckDB SQL. The tests compare the two."""

UNUSUAL_AMOUNTS = """
SELECT seq, transaction_id, from_account_id, amount, history_count,
       (ln(if(amount > 0, amount, NULL)) - mean) / deviation AS z_score
FROM staged_transactions JOIN (
    SELECT from_account_id, count(*) AS history_count, avg(ln(amount)) AS mean,
           stddev_samp(ln(amount)) AS deviation
    FROM stored_transactions WHERE amount > 0
    GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT amount) > 1
) USING (from_account_id)
WHERE z_score > 3
"""
