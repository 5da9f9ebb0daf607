WITH cells AS (
    SELECT income_tier, merchant_category, count(*) AS debit_count, count(DISTINCT customer_id) AS customer_count,
        ${outflow} AS total_spend
    FROM ${owned_transactions}
    WHERE amount < 0
    GROUP BY 1, 2
), tiers AS (
    SELECT income_tier, sum((100 * total_spend)::HUGEINT) AS whole FROM cells GROUP BY 1
)
SELECT cells.*,
    (((20000 * (100 * total_spend)::HUGEINT + whole) // (2 * whole))::INTEGER * 0.01)::DECIMAL(5, 2) AS share_pct
FROM cells JOIN tiers USING (income_tier)
