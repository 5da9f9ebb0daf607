SELECT 'income_tiers' AS report_name, count(*) AS row_count,
    coalesce(sum(income), 0)::DECIMAL(38, 2) AS control_total
FROM ${income_tiers}
UNION ALL
SELECT 'segment_activity', count(*), coalesce(sum(avg_total_spend), 0)::DECIMAL(38, 2)
FROM ${segment_activity}
UNION ALL
SELECT 'frequency_recency', count(*), coalesce(sum(days_since_last_txn), 0)::DECIMAL(38, 2)
FROM ${frequency_recency}
UNION ALL
SELECT 'customer_segments', count(*), coalesce(sum(total_spend), 0)::DECIMAL(38, 2)
FROM ${customer_segments}
