SELECT region, transaction_date::DATE AS flow_date, count(*) AS txn_count, ${inflow} AS total_inflow,
    ${outflow} AS total_outflow, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS net_cash_flow
FROM (SELECT DISTINCT * FROM txn_feed) JOIN bank_accounts USING (account_id) JOIN bank_customers USING (customer_id)
WHERE transaction_date IS NOT NULL
GROUP BY 1, 2
