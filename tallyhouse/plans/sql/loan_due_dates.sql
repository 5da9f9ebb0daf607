SELECT DISTINCT loan_id, issue_date,
    issue_date + 30 * if(term_months BETWEEN 1 AND 600, term_months, NULL) AS due_date
FROM new_loans
