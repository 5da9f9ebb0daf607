SELECT own_key AS transaction_id, parent_key AS account_id, try_cast(texts[3] AS TIMESTAMP) AS transaction_date,
    try_cast(texts[4] AS DECIMAL(12, 2)) AS amount, texts[5] AS merchant_category,
    lower(texts[6]) AS transaction_type
FROM ${judged_lines}
WHERE table_name = 'transactions' AND outcome = 'loaded'
