SELECT transaction_id, account_id, transaction_date, amount,
    (((n - 20000 * total) // (2 * n))::DECIMAL(30, 0) * -0.000001)::DECIMAL(16, 6) AS avg_amount,
    sqrt(spread::DOUBLE) / n / 100 AS stddev_amount, 'FLAGGED: Outlier amount' AS fraud_flag
FROM ${debit_history}
WHERE cents < 0 AND distance > 9 * spread
