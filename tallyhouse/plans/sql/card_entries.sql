SELECT account_id, credit_limit, transaction_date, amount
FROM bank_transactions JOIN bank_accounts USING (account_id)
WHERE account_type = 'credit' AND transaction_date IS NOT NULL AND amount IS NOT NULL
