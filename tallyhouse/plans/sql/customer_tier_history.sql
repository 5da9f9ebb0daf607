WITH states AS (
    SELECT customer_id, region, updated_at AS valid_from,
        CASE
            WHEN income IS NULL OR income > 120000 OR (income > 80000 AND income < 80001) THEN 'High Income'
            WHEN income > 80000 THEN 'Upper-Middle Income'
            ELSE if(income >= 40000, 'Middle Income', 'Low Income')
        END AS income_tier
    FROM (FROM bank_customers UNION ALL BY NAME FROM ${effective_updates})
), versions AS (
    FROM states
    WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
    QUALIFY region IS DISTINCT FROM lag(region) OVER history
        OR income_tier IS DISTINCT FROM lag(income_tier) OVER history
)
SELECT customer_id, (row_number() OVER history)::INTEGER AS version_no, region, income_tier, valid_from,
    lead(valid_from) OVER history AS valid_to
FROM versions
WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
