-- Transactions whose account and owner are both known.
SELECT entry.*, customer_id, region, income_tier
FROM bank_transactions AS entry
JOIN bank_accounts USING (account_id)
JOIN ${income_tiers} USING (customer_id)
