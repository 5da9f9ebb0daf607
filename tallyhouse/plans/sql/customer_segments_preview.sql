FROM ${customer_segments} ORDER BY customer_id LIMIT 50
