-- Every column of the core tables, with the rule that its CSV text has to meet.
FROM (
    VALUES
        ('customers', 1, 'customer_id', 'bigint', 'id', '[0-9]{1,18}'),
        ('customers', 2, 'full_name', 'string', 'length', '(?s).{0,100}'),
        ('customers', 3, 'region', 'string', 'length', '(?s).{0,50}'),
        ('customers', 4, 'income', 'decimal(12,2)', 'decimal', '-?[0-9]{1,10}(\.[0-9]{1,2})?'),
        ('customers', 5, 'signup_date', 'date', 'date', '.{10}'),
        ('accounts', 1, 'account_id', 'bigint', 'id', '[0-9]{1,18}'),
        ('accounts', 2, 'customer_id', 'bigint', 'id', '[0-9]{1,18}'),
        ('accounts', 3, 'account_type', 'string', 'not_listed', 'checking|savings|credit'),
        ('accounts', 4, 'credit_limit', 'decimal(12,2)', 'decimal', '-?[0-9]{1,10}(\.[0-9]{1,2})?'),
        ('accounts', 5, 'opened_date', 'date', 'date', '.{10}'),
        ('transactions', 1, 'transaction_id', 'bigint', 'id', '[0-9]{1,18}'),
        ('transactions', 2, 'account_id', 'bigint', 'id', '[0-9]{1,18}'),
        ('transactions', 3, 'transaction_date', 'timestamp_ntz', 'timestamp', '.{19}'),
        ('transactions', 4, 'amount', 'decimal(12,2)', 'decimal', '-?[0-9]{1,10}(\.[0-9]{1,2})?'),
        ('transactions', 5, 'merchant_category', 'string', 'length', '(?s).{0,50}'),
        ('transactions', 6, 'transaction_type', 'string', 'not_listed',
            'purchase|transfer|withdrawal|payment|deposit'),
        ('loans', 1, 'loan_id', 'bigint', 'id', '[0-9]{1,18}'),
        ('loans', 2, 'customer_id', 'bigint', 'id', '[0-9]{1,18}'),
        ('loans', 3, 'loan_amount', 'decimal(12,2)', 'decimal', '-?[0-9]{1,10}(\.[0-9]{1,2})?'),
        ('loans', 4, 'interest_rate', 'decimal(5,2)', 'decimal', '-?[0-9]{1,3}(\.[0-9]{1,2})?'),
        ('loans', 5, 'issue_date', 'date', 'date', '.{10}'),
        ('loans', 6, 'due_date', 'date', 'date', '.{10}'),
        ('loans', 7, 'status', 'string', 'not_listed', 'current|paid|defaulted')
) AS declared (table_name, column_no, column_name, data_type, rule, pattern)
