SELECT *, NULL::TIMESTAMP AS updated_at FROM bank_customers ANTI JOIN customer_updates USING (customer_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id) FROM ${effective_updates}
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY customer_id)
