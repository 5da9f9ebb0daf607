SELECT region, income_tier, count(*) AS num_customers,
    (((20 * sum(txn_count) + count(*)) // (2 * count(*)))::DECIMAL(30, 0) * 0.1)::DECIMAL(20, 1) AS avg_txn_count,
    (((sum((200 * total_spend)::HUGEINT) + count(*)) // (2 * count(*)))::DECIMAL(30, 0) * 0.01)::DECIMAL(22, 2)
        AS avg_total_spend
FROM ${customer_segments}
GROUP BY 1, 2
