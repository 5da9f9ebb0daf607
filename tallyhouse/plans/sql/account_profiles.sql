SELECT account_id, customer_id, account_type, credit_limit, income
FROM bank_accounts JOIN bank_customers USING (customer_id)
