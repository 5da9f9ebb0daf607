SELECT 'vw_fraud_flags' AS view_name, count(*) AS row_count,
    coalesce(sum(amount), 0)::DECIMAL(38, 2) AS control_total
FROM ${fraud_flags}
UNION ALL
SELECT 'vw_customer_segments', count(*), coalesce(sum(total_spend), 0)::DECIMAL(38, 2)
FROM ${customer_segments}
UNION ALL
SELECT 'vw_loan_default_rates', count(*), coalesce(sum(defaulted_loans), 0)::DECIMAL(38, 2)
FROM ${loan_default_rates}
UNION ALL
SELECT 'vw_credit_utilization', count(*), coalesce(sum(amount_owed), 0)::DECIMAL(38, 2)
FROM ${credit_utilization}
UNION ALL
SELECT 'vw_monthly_cash_flow', count(*), coalesce(sum(net_cash_flow), 0)::DECIMAL(38, 2)
FROM ${monthly_cash_flow}
