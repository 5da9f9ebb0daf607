WITH debits AS (
    SELECT *, (100 * amount)::HUGEINT AS cents FROM ${placed_debits}
), judged AS (
    SELECT *, count(*) OVER prior AS n, sum(cents) OVER prior AS total, sum(cents * cents) OVER prior AS squares
    FROM debits
    WINDOW prior AS (
        PARTITION BY account_id ORDER BY epoch_us(transaction_date)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT transaction_id, account_id, transaction_date, amount, n AS prior_count, total / n / 100 AS prior_avg,
    sqrt((n * squares - total * total)::DOUBLE) / n / 100 AS prior_stddev
FROM judged
WHERE n >= 10 AND (n * cents - total) * (n * cents - total) > 9 * (n * squares - total * total)
