SELECT customer_id, days_since_last_txn, txn_count, total_spend,
    (1 + 5 * (rank() OVER (ORDER BY days_since_last_txn DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY txn_count) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM ${customer_segments}
WHERE days_since_last_txn IS NOT NULL
