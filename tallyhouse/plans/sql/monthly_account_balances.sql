WITH entries AS (
    SELECT account_id, transaction_date::DATE AS day, ${inflow} AS inflow, ${outflow} AS outflow
    FROM bank_transactions
    WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY 1, 2
), calendar AS (
    SELECT account_id,
        unnest(generate_series(date_trunc('month', min(day)), last_day(max(day)), INTERVAL 1 DAY))::DATE AS day
    FROM entries
    GROUP BY 1
), days AS (
    SELECT account_id, day, inflow, outflow,
        coalesce(sum(inflow - outflow) OVER (PARTITION BY account_id ORDER BY day), 0) AS balance
    FROM calendar LEFT JOIN entries USING (account_id, day)
), months AS (
    SELECT account_id, strftime(day, '%Y-%m') AS month,
        coalesce(sum(inflow), 0) AS money_in, coalesce(sum(outflow), 0) AS money_out,
        arg_max(balance, day) AS closing, sum((100 * balance)::HUGEINT) AS cent_days, count(*) AS n
    FROM days
    GROUP BY 1, 2
)
SELECT account_id, month, (closing - money_in + money_out)::DECIMAL(22, 2) AS opening_balance,
    money_in::DECIMAL(22, 2) AS inflow, money_out::DECIMAL(22, 2) AS outflow,
    closing::DECIMAL(22, 2) AS closing_balance,
    ((sign(cent_days) * ((2 * abs(cent_days) + n) // (2 * n)))::DECIMAL(30, 0) * 0.01)::DECIMAL(22, 2)
        AS avg_daily_balance
FROM months
