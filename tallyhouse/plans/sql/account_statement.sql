SELECT * EXCLUDE (transaction_id) FROM ${running_balance} WHERE account_id = 1
