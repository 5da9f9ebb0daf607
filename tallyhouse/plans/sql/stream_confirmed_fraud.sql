SELECT DISTINCT review_id, transaction_id, account_id, amount,
    ((epoch_us(reviewed_at) - epoch_us(posted_at)) // 3600000000)::INTEGER AS hours_to_confirm
FROM fraud_reviews JOIN txn_feed USING (transaction_id)
WHERE is_fraud AND reviewed_at BETWEEN posted_at AND posted_at + INTERVAL 7 DAYS
