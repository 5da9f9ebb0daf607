SELECT DISTINCT * EXCLUDE (term_months), NULL::DATE AS due_date, 'current' AS status FROM new_loans
