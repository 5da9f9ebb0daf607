SELECT file_name, count(*) - count(fault) AS accepted_lines, count(fault) AS rejected_lines,
    coalesce(sum(try_cast(texts[4] AS DECIMAL(12, 2))) FILTER (fault IS NULL), 0)::DECIMAL(22, 2) AS net_amount,
    max(try_cast(texts[3] AS TIMESTAMP)) FILTER (fault IS NULL) AS latest_date
FROM ${checked_lines}
WHERE table_name = 'transactions'
GROUP BY 1
