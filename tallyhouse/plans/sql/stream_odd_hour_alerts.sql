WITH bank_transactions AS (SELECT DISTINCT * FROM txn_feed)
SELECT transaction_id, account_id, transaction_date, amount, customer_id, txn_hour, fraud_flag
FROM ${odd_hour_purchases} LEFT JOIN bank_accounts USING (account_id)
