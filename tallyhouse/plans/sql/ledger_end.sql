SELECT max(transaction_date)::DATE FROM bank_transactions
