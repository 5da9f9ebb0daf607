SELECT *, ${frequency_band} AS frequency_segment FROM ${income_tiers} JOIN ${customer_activity} USING (customer_id)
