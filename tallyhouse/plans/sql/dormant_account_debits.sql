SELECT transaction_id, account_id, transaction_date, amount,
    (transaction_date::DATE - max(transaction_date::DATE) OVER prior)::INTEGER AS idle_days,
    greatest(-min(amount) OVER prior, 0)::DECIMAL(12, 2) AS largest_earlier_debit
FROM bank_transactions
WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW prior AS (PARTITION BY account_id ORDER BY transaction_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
QUALIFY idle_days > 90 AND -amount > largest_earlier_debit
