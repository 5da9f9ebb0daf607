WITH RECURSIVE judged AS (
    SELECT transaction_id, account_id, amount, (100 * amount)::HUGEINT AS cents, 0 AS removed_in_round,
        0::DOUBLE AS avg_amount, 0::DOUBLE AS stddev_amount, false AS is_removed, true AS is_unsettled
    FROM bank_transactions
    WHERE amount < 0 AND account_id IS NOT NULL
    UNION ALL
    SELECT *, bool_or(is_out) OVER (PARTITION BY account_id)
    FROM (
        SELECT transaction_id, account_id, amount, cents, removed_in_round + 1, total / n / 100,
            sqrt((n * squares - total * total)::DOUBLE) / n / 100,
            (n * cents - total) * (n * cents - total) > 9 * (n * squares - total * total) AS is_out
        FROM (
            SELECT *, count(*) OVER account AS n, sum(cents) OVER account AS total,
                sum(cents * cents) OVER account AS squares
            FROM judged
            WHERE is_unsettled AND NOT is_removed
            WINDOW account AS (PARTITION BY account_id)
        )
    )
)
SELECT transaction_id, account_id, amount, removed_in_round, avg_amount, stddev_amount FROM judged WHERE is_removed
