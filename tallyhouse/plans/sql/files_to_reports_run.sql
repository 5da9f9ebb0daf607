-- The loaded tables take the place of the typed inputs.
WITH bank_customers AS MATERIALIZED ${load_customers_csv},
    bank_accounts AS MATERIALIZED ${load_accounts_csv},
    bank_transactions AS MATERIALIZED ${load_transactions_csv},
    bank_loans AS MATERIALIZED ${load_loans_csv}
SELECT 'load' AS stage, table_name AS output_name, row_count FROM ${row_counts}
UNION ALL SELECT 'report', 'running_balance', count(*) FROM ${running_balance}
UNION ALL SELECT 'report', 'monthly_spend_change', count(*) FROM ${monthly_spend_change}
UNION ALL SELECT 'report', 'regional_spend_rank', count(*) FROM ${regional_spend_rank}
UNION ALL SELECT 'report', 'amount_outliers', count(*) FROM ${amount_outliers}
UNION ALL SELECT 'report', 'odd_hour_purchases', count(*) FROM ${odd_hour_purchases}
UNION ALL SELECT 'report', 'rapid_fire_debits', count(*) FROM ${rapid_fire_debits}
UNION ALL SELECT 'report', 'fraud_flags', count(*) FROM ${fraud_flags}
UNION ALL SELECT 'report', 'income_tiers', count(*) FROM ${income_tiers}
UNION ALL SELECT 'report', 'segment_activity', count(*) FROM ${segment_activity}
UNION ALL SELECT 'report', 'frequency_recency', count(*) FROM ${frequency_recency}
UNION ALL SELECT 'report', 'customer_segments', count(*) FROM ${customer_segments}
UNION ALL SELECT 'report', 'loan_default_rates', count(*) FROM ${loan_default_rates}
UNION ALL SELECT 'report', 'credit_utilization', count(*) FROM ${credit_utilization}
UNION ALL SELECT 'report', 'monthly_cash_flow', count(*) FROM ${monthly_cash_flow}
UNION ALL SELECT 'report', 'regional_cash_flow', count(*) FROM ${regional_cash_flow}
