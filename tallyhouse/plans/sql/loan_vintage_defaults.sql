SELECT strftime(issue_date, '%Y-Q') || quarter(issue_date) AS vintage, income_tier,
    count(*) AS total_loans, count(*) FILTER (status = 'defaulted') AS defaulted_loans,
    coalesce(sum(loan_amount), 0)::DECIMAL(22, 2) AS total_amount,
    coalesce(sum(loan_amount) FILTER (status = 'defaulted'), 0)::DECIMAL(22, 2) AS defaulted_amount,
    defaulted_loans / total_loans AS observed_rate, avg(default_prob) AS expected_rate
FROM bank_loans JOIN ${income_tiers} USING (customer_id) JOIN ${loan_default_scores} USING (loan_id)
GROUP BY 1, 2
