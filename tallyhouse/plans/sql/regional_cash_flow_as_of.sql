SELECT if(moved.update_id IS NULL, entry.region, moved.region) AS region, ${month} AS month,
    count(*) AS txn_count, ${inflow} AS total_inflow, ${outflow} AS total_outflow
FROM (FROM ${owned_transactions} WHERE transaction_date IS NOT NULL) AS entry
ASOF LEFT JOIN ${effective_updates} AS moved
    ON entry.customer_id = moved.customer_id AND entry.transaction_date >= moved.updated_at
GROUP BY 1, 2
