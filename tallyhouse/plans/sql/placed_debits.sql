FROM bank_transactions WHERE amount < 0 AND account_id IS NOT NULL AND transaction_date IS NOT NULL
