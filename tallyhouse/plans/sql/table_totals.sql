-- The row count and control total of each core table.
SELECT 'customers' AS table_name, count(*) AS row_count, coalesce(sum(income), 0)::DECIMAL(38, 2) AS control_total
FROM bank_customers
UNION ALL SELECT 'accounts', count(*), coalesce(sum(credit_limit), 0) FROM bank_accounts
UNION ALL SELECT 'transactions', count(*), coalesce(sum(amount), 0) FROM bank_transactions
UNION ALL SELECT 'loans', count(*), coalesce(sum(loan_amount), 0) FROM bank_loans
