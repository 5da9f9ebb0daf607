SELECT loan_id, customer_id,
    if(
        income + interest_rate IS NULL,
        NULL,
        least(0.35, 0.05 * greatest(0.5, 1.5 - income::DOUBLE / 80000) + 0.4 * interest_rate::DOUBLE / 100)
    ) AS default_prob
FROM bank_loans JOIN bank_customers USING (customer_id)
