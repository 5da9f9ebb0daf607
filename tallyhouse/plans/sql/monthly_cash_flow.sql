SELECT ${month} AS month, ${inflow} AS total_inflow, ${outflow} AS total_outflow,
    sum(amount)::DECIMAL(22, 2) AS net_cash_flow
FROM bank_transactions
GROUP BY 1
