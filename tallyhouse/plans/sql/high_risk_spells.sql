WITH moments AS (
    SELECT account_id, credit_limit, transaction_date, -sum(sum(amount)) OVER history AS debt,
        lead(transaction_date) OVER history AS next_time
    FROM ${card_entries}
    WHERE credit_limit > 0
    GROUP BY 1, 2, 3
    WINDOW history AS (PARTITION BY account_id ORDER BY transaction_date)
), numbered AS (
    SELECT *, 10 * debt > 7 * credit_limit AS is_high,
        sum((NOT is_high)::INTEGER) OVER (PARTITION BY account_id ORDER BY transaction_date) AS calm_moments
    FROM moments
)
SELECT account_id, min(transaction_date) AS started_at, last(next_time ORDER BY transaction_date) AS ended_at,
    max(debt)::DECIMAL(22, 2) AS peak_owed, max(debt) > credit_limit AS over_limit
FROM numbered
WHERE is_high
GROUP BY account_id, credit_limit, calm_moments
