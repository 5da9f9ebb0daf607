SELECT transaction_id, account_id, transaction_date, amount,
    count(*) OVER (PARTITION BY account_id ORDER BY transaction_date RANGE INTERVAL 900 SECONDS PRECEDING)
        AS txns_in_window
FROM ${placed_debits}
QUALIFY txns_in_window >= 3
