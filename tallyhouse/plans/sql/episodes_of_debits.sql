-- The episodes of a table named `debits`.
SELECT account_id, min(transaction_date) AS started_at, max(transaction_date) AS ended_at,
    count(*) AS debit_count, ${outflow} AS total_spend
FROM (
    SELECT *, sum(is_start::INTEGER) OVER (PARTITION BY account_id ORDER BY transaction_date) AS episode
    FROM (
        SELECT *, (transaction_date < lag(transaction_date) OVER account + INTERVAL 960 SECONDS) IS NOT TRUE AS is_start
        FROM debits
        WINDOW account AS (PARTITION BY account_id ORDER BY transaction_date)
    )
)
GROUP BY account_id, episode
HAVING count(*) >= 3
