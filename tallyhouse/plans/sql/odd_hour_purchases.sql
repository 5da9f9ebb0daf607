SELECT transaction_id, account_id, transaction_date, purchase_hour::INTEGER AS txn_hour, amount,
    transaction_type, 'FLAGGED: Odd hour' AS fraud_flag
FROM ${debit_history}
WHERE purchase_hour IN (1, 2, 3, 4)
