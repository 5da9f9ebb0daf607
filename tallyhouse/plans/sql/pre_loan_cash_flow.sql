WITH pairs AS (
    SELECT loan_id, loan.customer_id, status, entry.amount AS any_amount,
        issue_date - transaction_date::DATE <= 90 AS is_recent, if(is_recent, entry.amount, NULL) AS amount
    FROM bank_loans AS loan
    LEFT JOIN (FROM bank_transactions JOIN bank_accounts USING (account_id)) AS entry
        ON entry.customer_id = loan.customer_id AND transaction_date::DATE < issue_date
    WHERE loan.customer_id IS NOT NULL AND issue_date IS NOT NULL
)
SELECT loan_id, customer_id, status, count(*) FILTER (is_recent) AS txn_count, ${inflow} AS inflow,
    ${outflow} AS outflow, coalesce(sum(any_amount), 0)::DECIMAL(22, 2) AS balance_at_issue
FROM pairs
GROUP BY 1, 2, 3
