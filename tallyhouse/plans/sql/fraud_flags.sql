SELECT transaction_id, account_id, transaction_date, amount, transaction_type,
    coalesce(
        if(distance > 9 * spread, 'Outlier amount', NULL),
        if(purchase_hour IN (1, 2, 3, 4), 'Odd hour', NULL),
        if(minutes_since_last <= 15, 'Rapid-fire burst', NULL)
    ) AS fraud_flag
FROM ${debit_history}
WHERE n > 0 AND fraud_flag IS NOT NULL
