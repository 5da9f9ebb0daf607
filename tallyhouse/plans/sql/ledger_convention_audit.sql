WITH entries AS (
    SELECT *, min(transaction_id) OVER (
        PARTITION BY account_id, transaction_date, amount, merchant_category, transaction_type
    ) AS original, account_id IS NULL OR transaction_date IS NULL OR amount IS NULL AS has_gap
    FROM bank_transactions LEFT JOIN bank_accounts USING (account_id)
)
SELECT transaction_id, 'missing_value' AS issue, account_id FROM entries WHERE has_gap
UNION ALL
SELECT transaction_id, 'sign_mismatch', account_id FROM entries
WHERE (amount > 0 AND transaction_type IN ('purchase', 'transfer', 'withdrawal'))
    OR (amount < 0 AND transaction_type IN ('payment', 'deposit'))
UNION ALL
SELECT transaction_id, 'unknown_account', account_id FROM entries WHERE account_id IS NOT NULL AND account_type IS NULL
UNION ALL
SELECT transaction_id, 'before_opening', account_id FROM entries WHERE transaction_date::DATE < opened_date
UNION ALL
SELECT transaction_id, 'double_booking', account_id FROM entries WHERE NOT has_gap AND transaction_id != original
