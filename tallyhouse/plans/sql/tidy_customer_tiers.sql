WITH spellings AS (
    SELECT region, first(region) OVER (
        PARTITION BY lower(strip_accents(trim(region, ' '))) ORDER BY count(*) DESC, region
    ) AS tidy_region
    FROM bank_customers
    WHERE trim(region, ' ') != ''
    GROUP BY region
)
SELECT customer_id, region, tidy_region,
    CASE
        WHEN income > 80000 AND income < 80001 THEN 'Upper-Middle Income'
        WHEN income IS NOT NULL THEN income_tier
    END AS income_tier
FROM ${income_tiers} LEFT JOIN spellings USING (region)
