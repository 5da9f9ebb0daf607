SELECT own_key AS customer_id, texts[2] AS full_name, texts[3] AS region,
    try_cast(texts[4] AS DECIMAL(12, 2)) AS income, try_cast(texts[5] AS DATE) AS signup_date
FROM ${judged_lines}
WHERE table_name = 'customers' AND outcome = 'loaded'
