SELECT own_key AS loan_id, parent_key AS customer_id, try_cast(texts[3] AS DECIMAL(12, 2)) AS loan_amount,
    try_cast(texts[4] AS DECIMAL(5, 2)) AS interest_rate, try_cast(texts[5] AS DATE) AS issue_date,
    try_cast(texts[6] AS DATE) AS due_date, lower(texts[7]) AS status
FROM ${judged_lines}
WHERE table_name = 'loans' AND outcome = 'loaded'
