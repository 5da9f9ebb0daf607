SELECT ${month} AS month, count(row_state) AS txn_count, ${inflow} AS total_inflow, ${outflow} AS total_outflow,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS net_cash_flow,
    (net_cash_flow - coalesce(sum(old_amount), 0))::DECIMAL(22, 2) AS net_change
FROM (
    FROM ${merge_ledger_corrections}
    UNION ALL BY NAME
    SELECT transaction_date, amount AS old_amount FROM bank_transactions
)
GROUP BY 1
