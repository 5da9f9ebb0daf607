SELECT region, income_tier, count(*) AS total_loans, count(*) FILTER (status = 'defaulted') AS defaulted_loans,
    ((20000 * defaulted_loans + total_loans) // (2 * total_loans) * 0.01)::DECIMAL(5, 2) AS default_rate_pct
FROM bank_loans JOIN ${income_tiers} USING (customer_id)
GROUP BY 1, 2
