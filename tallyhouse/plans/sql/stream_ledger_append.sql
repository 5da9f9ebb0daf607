SELECT DISTINCT * FROM txn_feed ANTI JOIN bank_transactions USING (transaction_id)
