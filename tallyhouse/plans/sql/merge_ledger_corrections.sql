SELECT *, 'kept' AS row_state FROM bank_transactions ANTI JOIN txn_corrections USING (transaction_id)
UNION ALL BY NAME
SELECT * EXCLUDE (correction_id, corrected_at, is_void),
    if(transaction_id IN (SELECT transaction_id FROM bank_transactions), 'replaced', 'inserted') AS row_state
FROM txn_corrections
QUALIFY NOT is_void
    AND row_number() OVER (PARTITION BY transaction_id ORDER BY corrected_at DESC, correction_id DESC) = 1
