CASE
    WHEN coalesce(credit_limit, 0) <= 0 OR 10 * debt < 3 * credit_limit THEN 'Low Risk'
    WHEN 10 * debt <= 7 * credit_limit THEN 'Medium Risk'
    ELSE 'High Risk'
END
