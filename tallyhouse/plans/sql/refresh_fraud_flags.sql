WITH grown AS ${grown_ledger}
SELECT transaction_id, account_id, earlier.fraud_flag AS old_flag, later.fraud_flag AS new_flag,
    if(old_flag IS NULL, 'raised', if(new_flag IS NULL, 'cleared', 'relabelled')) AS change_kind
FROM ${fraud_flags} AS earlier
FULL JOIN (WITH bank_transactions AS (FROM grown) FROM ${fraud_flags}) AS later USING (transaction_id, account_id)
WHERE old_flag IS DISTINCT FROM new_flag
