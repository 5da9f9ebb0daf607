WITH members AS (
    SELECT customer_id, year(signup_date)::INTEGER AS signup_year,
        count(*) OVER (PARTITION BY year(signup_date)) AS cohort_size
    FROM bank_customers
    WHERE signup_date IS NOT NULL
)
SELECT signup_year, ${month} AS month, count(DISTINCT customer_id) AS active_customers, ${outflow} AS total_spend,
    cohort_size, ((20000 * active_customers + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2) AS active_pct
FROM ${owned_transactions} JOIN members USING (customer_id)
WHERE transaction_date IS NOT NULL
GROUP BY 1, 2, cohort_size
