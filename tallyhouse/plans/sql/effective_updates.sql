SELECT * FROM customer_updates
QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY update_id DESC) = 1
