SELECT customer_id, full_name, region, total_spend, rank() OVER spenders AS region_rank
FROM ${customer_segments}
WINDOW spenders AS (PARTITION BY region ORDER BY -total_spend)
