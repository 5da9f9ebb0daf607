WITH active_days AS (
    SELECT DISTINCT customer_id, transaction_date::DATE AS day
    FROM ${owned_transactions}
    WHERE transaction_date IS NOT NULL
), month_ends AS (
    SELECT customer_id,
        last_day(unnest(generate_series(date_trunc('month', min(day)), ${ledger_end}, INTERVAL 1 MONTH))) AS month_end
    FROM active_days
    GROUP BY 1
), banded AS (
    SELECT customer_id, strftime(month_end, '%Y-%m') AS month, month_end - max(day) AS days_since_last_txn,
        ${recency_band} AS to_segment
    FROM month_ends JOIN active_days USING (customer_id)
    WHERE day <= month_end
    GROUP BY customer_id, month_end
)
SELECT month, from_segment, to_segment, count(*) AS customer_count
FROM (SELECT *, lag(to_segment, 1, 'New') OVER (PARTITION BY customer_id ORDER BY month) AS from_segment FROM banded)
GROUP BY ALL
