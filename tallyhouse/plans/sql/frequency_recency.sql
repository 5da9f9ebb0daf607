SELECT * EXCLUDE (total_spend), ${frequency_band} AS frequency_segment, ${recency_band} AS recency_segment
FROM ${customer_activity}
