SELECT customer_id, count(*) AS txn_count, ${outflow} AS total_spend,
    (${ledger_end} - max(transaction_date)::DATE)::INTEGER AS days_since_last_txn
FROM bank_transactions JOIN bank_accounts USING (account_id)
GROUP BY customer_id
