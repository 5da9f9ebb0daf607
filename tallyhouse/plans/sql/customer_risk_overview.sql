SELECT customer_id, region,
    (SELECT count(*) FROM bank_accounts AS own WHERE own.customer_id = person.customer_id) AS account_count,
    coalesce(txn_count, 0) AS txn_count, coalesce(total_spend, 0)::DECIMAL(22, 2) AS total_spend,
    coalesce(flags, 0) AS flagged_count, coalesce(owed, 0)::DECIMAL(22, 2) AS card_debt, worst_risk_tier,
    coalesce(loans, 0) AS loan_count, coalesce(defaults, 0) AS defaulted_loans,
    coalesce(outstanding, 0)::DECIMAL(22, 2) AS current_loan_amount
FROM bank_customers AS person
LEFT JOIN ${customer_activity} USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS flags FROM ${fraud_flags} JOIN bank_accounts USING (account_id) GROUP BY 1
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, sum(amount_owed) AS owed,
        arg_max(risk_tier, list_position(['Low Risk', 'Medium Risk', 'High Risk'], risk_tier)) AS worst_risk_tier
    FROM ${credit_utilization}
    GROUP BY 1
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS loans, count(*) FILTER (status = 'defaulted') AS defaults,
        sum(loan_amount) FILTER (status = 'current') AS outstanding
    FROM bank_loans
    GROUP BY 1
) USING (customer_id)
