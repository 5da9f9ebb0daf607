SELECT region, income_tier, count(*) AS txn_count,
    count(*) FILTER (fraud_flag = 'Outlier amount') AS outlier_count,
    count(*) FILTER (fraud_flag = 'Odd hour') AS odd_hour_count,
    count(*) FILTER (fraud_flag = 'Rapid-fire burst') AS rapid_fire_count,
    count(DISTINCT customer_id) FILTER (fraud_flag IS NOT NULL) AS flagged_customers,
    ((20000 * count(fraud_flag) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS flagged_pct
FROM ${owned_transactions} LEFT JOIN ${fraud_flags} USING (transaction_id)
GROUP BY 1, 2
