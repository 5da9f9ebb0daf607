SELECT *, (total_spend - prev_month_spend)::DECIMAL(22, 2) AS spend_change
FROM (
    SELECT *, lag(total_spend) OVER (PARTITION BY customer_id ORDER BY month NULLS FIRST) AS prev_month_spend
    FROM (
        SELECT customer_id, ${month} AS month, ${outflow} AS total_spend
        FROM bank_transactions JOIN bank_accounts USING (account_id)
        GROUP BY 1, 2
    )
)
