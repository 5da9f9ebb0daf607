-- Each transaction with its account's debit statistics in cents. It lies beyond k deviations exactly when
-- distance > k * k * spread.
WITH entries AS (
    SELECT *, (100 * amount)::HUGEINT AS cents FROM bank_transactions
), baselines AS (
    SELECT account_id, count(*) AS n, sum(cents) AS total, sum(cents * cents) AS squares
    FROM entries
    WHERE cents < 0
    GROUP BY 1
), pauses AS (
    SELECT transaction_id,
        (epoch_us(transaction_date) - lag(epoch_us(transaction_date)) OVER debits) // 60000000 AS minutes_since_last
    FROM entries
    WHERE cents < 0 AND transaction_date IS NOT NULL
    WINDOW debits AS (PARTITION BY account_id ORDER BY transaction_date, transaction_id)
)
SELECT *, (n * cents - total) * (n * cents - total) AS distance, n * squares - total * total AS spread,
    if(transaction_type = 'purchase', hour(transaction_date), NULL) AS purchase_hour
FROM entries LEFT JOIN baselines USING (account_id) LEFT JOIN pauses USING (transaction_id)
