SELECT transaction_id, account_id, transaction_date, amount, minutes_since_last,
    'FLAGGED: Rapid-fire burst' AS fraud_flag
FROM ${debit_history}
WHERE minutes_since_last <= 15
