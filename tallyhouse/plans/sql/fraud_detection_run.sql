SELECT 'amount_outliers' AS report_name, count(*) AS row_count,
    coalesce(sum(amount), 0)::DECIMAL(38, 2) AS control_total
FROM ${amount_outliers}
UNION ALL
SELECT 'odd_hour_purchases', count(*), coalesce(sum(amount), 0)::DECIMAL(38, 2)
FROM ${odd_hour_purchases}
UNION ALL
SELECT 'rapid_fire_debits', count(*), coalesce(sum(minutes_since_last), 0)::DECIMAL(38, 2)
FROM ${rapid_fire_debits}
UNION ALL
SELECT 'fraud_flags', count(*), coalesce(sum(amount), 0)::DECIMAL(38, 2)
FROM ${fraud_flags}
