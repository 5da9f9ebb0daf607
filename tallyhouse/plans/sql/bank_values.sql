-- Every row of the core tables as a list of texts.
SELECT 'customers' AS table_name, customer_id AS record_id, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts FROM bank_customers
UNION ALL SELECT 'accounts', account_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM bank_accounts
UNION ALL SELECT 'transactions', transaction_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM bank_transactions
UNION ALL SELECT 'loans', loan_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM bank_loans
