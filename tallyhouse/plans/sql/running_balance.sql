SELECT * EXCLUDE (merchant_category), (sum(amount) OVER history)::DECIMAL(22, 2) AS running_balance
FROM bank_transactions
WINDOW history AS (PARTITION BY account_id ORDER BY transaction_date NULLS FIRST RANGE UNBOUNDED PRECEDING)
