SELECT transaction_id, account_id, transaction_date, amount, total / n / 100 AS avg_amount,
    sqrt(spread::DOUBLE) / n / 100 AS stddev_amount, 'FLAGGED: Outlier amount' AS fraud_flag
FROM (SELECT *, (100 * amount)::HUGEINT AS cents FROM ${stream_ledger_append})
JOIN (SELECT DISTINCT account_id, n, total, spread FROM ${debit_history}) USING (account_id)
WHERE cents < 0 AND n >= 10 AND (n * cents - total) * (n * cents - total) > 9 * spread
