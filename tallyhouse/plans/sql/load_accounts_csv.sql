SELECT own_key AS account_id, parent_key AS customer_id, lower(texts[3]) AS account_type,
    try_cast(texts[4] AS DECIMAL(12, 2)) AS credit_limit, try_cast(texts[5] AS DATE) AS opened_date
FROM ${judged_lines}
WHERE table_name = 'accounts' AND outcome = 'loaded'
