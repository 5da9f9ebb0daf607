SELECT 'account_statement' AS report_name, count(*) AS row_count,
    coalesce(sum(running_balance), 0)::DECIMAL(38, 2) AS control_total
FROM ${account_statement}
UNION ALL
SELECT 'monthly_spend_change', count(*), coalesce(sum(spend_change), 0)::DECIMAL(38, 2)
FROM ${monthly_spend_change}
UNION ALL
SELECT 'regional_spend_rank', count(*), coalesce(sum(region_rank), 0)::DECIMAL(38, 2)
FROM ${regional_spend_rank}
