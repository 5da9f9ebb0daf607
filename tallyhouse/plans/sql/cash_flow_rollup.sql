SELECT ['region_month', 'region', 'month', 'total'][grouping(region, month) + 1] AS group_level, region, month,
    count(*) AS txn_count, ${inflow} AS total_inflow, ${outflow} AS total_outflow,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS net_cash_flow
FROM (
    SELECT region, ${month} AS month, amount
    FROM bank_transactions LEFT JOIN bank_accounts USING (account_id) LEFT JOIN bank_customers USING (customer_id)
)
GROUP BY CUBE (region, month)
