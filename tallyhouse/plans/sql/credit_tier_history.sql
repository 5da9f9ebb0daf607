WITH entries AS ${card_entries}, calendar AS (
    SELECT account_id,
        unnest(generate_series(date_trunc('month', min(transaction_date)), ${ledger_end}, INTERVAL 1 MONTH)) AS start
    FROM entries
    GROUP BY 1
), tiered AS (
    SELECT account_id, strftime(start, '%Y-%m') AS month, -sum(amount) AS debt,
        if(debt <= 0, 'No Debt', ${risk_band}) AS to_tier
    FROM calendar JOIN entries USING (account_id)
    WHERE transaction_date < start + INTERVAL 1 MONTH
    GROUP BY account_id, credit_limit, start
)
SELECT month, from_tier, to_tier, count(*) AS account_count, sum(greatest(debt, 0))::DECIMAL(22, 2) AS amount_owed
FROM (SELECT *, lag(to_tier, 1, 'New') OVER (PARTITION BY account_id ORDER BY month) AS from_tier FROM tiered)
GROUP BY ALL
