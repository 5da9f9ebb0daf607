SELECT account_id, customer_id, credit_limit, debt::DECIMAL(22, 2) AS amount_owed,
    ${utilization}::DECIMAL(26, 2) AS utilization_pct, ${risk_band} AS risk_tier
FROM bank_accounts JOIN (SELECT account_id, -sum(amount) AS debt FROM bank_transactions GROUP BY 1) USING (account_id)
WHERE account_type = 'credit' AND debt > 0
