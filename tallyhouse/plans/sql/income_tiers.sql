SELECT customer_id, full_name, region, income, coalesce(tier, 'High Income') AS income_tier
FROM bank_customers
LEFT JOIN (
    VALUES ('Low Income', -9999999999.99, 39999.99), ('Middle Income', 40000, 80000),
        ('Upper-Middle Income', 80001, 120000)
) AS tiers (tier, lowest, highest) ON income BETWEEN lowest AND highest
