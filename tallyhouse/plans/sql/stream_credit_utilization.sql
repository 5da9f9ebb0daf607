WITH balances AS (
    SELECT account_id, credit_limit, coalesce(booked, 0)::DECIMAL(22, 2) AS opening_balance,
        coalesce(arrivals, 0) AS new_txn_count,
        (opening_balance + coalesce(arrived, 0))::DECIMAL(22, 2) AS balance, greatest(-balance, 0) AS debt
    FROM bank_accounts
    LEFT JOIN (SELECT account_id, sum(amount) AS booked FROM bank_transactions GROUP BY 1) USING (account_id)
    LEFT JOIN (
        SELECT account_id, count(*) AS arrivals, sum(amount) AS arrived FROM ${stream_ledger_append} GROUP BY 1
    ) USING (account_id)
    WHERE account_type = 'credit'
)
SELECT * EXCLUDE (credit_limit, debt), ${utilization}::DECIMAL(26, 2) AS utilization_pct, ${risk_band} AS risk_tier
FROM balances
