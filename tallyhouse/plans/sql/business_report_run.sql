SELECT 'loan_default_rates' AS report_name, count(*) AS row_count,
    coalesce(sum(defaulted_loans), 0)::DECIMAL(38, 2) AS control_total
FROM ${loan_default_rates}
UNION ALL
SELECT 'credit_utilization', count(*), coalesce(sum(amount_owed), 0)::DECIMAL(38, 2)
FROM ${credit_utilization}
UNION ALL
SELECT 'monthly_cash_flow', count(*), coalesce(sum(net_cash_flow), 0)::DECIMAL(38, 2)
FROM ${monthly_cash_flow}
UNION ALL
SELECT 'regional_cash_flow', count(*), coalesce(sum(total_outflow), 0)::DECIMAL(38, 2)
FROM ${regional_cash_flow}
