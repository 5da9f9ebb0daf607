SELECT *, false AS is_new FROM bank_loans
UNION ALL BY NAME
SELECT DISTINCT granted.* EXCLUDE (term_months), due_date, 'current' AS status, true AS is_new
FROM new_loans AS granted JOIN ${loan_due_dates} USING (loan_id)
WHERE loan_id NOT IN (SELECT loan_id FROM bank_loans)
