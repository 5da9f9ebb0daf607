FROM ${fraud_flags} ORDER BY transaction_date DESC NULLS LAST, transaction_id LIMIT 100
