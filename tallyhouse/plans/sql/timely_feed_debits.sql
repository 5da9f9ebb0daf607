SELECT DISTINCT * FROM txn_feed
WHERE amount < 0 AND account_id IS NOT NULL
    AND transaction_date BETWEEN posted_at - INTERVAL 24 HOURS AND posted_at + INTERVAL 24 HOURS
