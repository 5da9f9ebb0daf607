WITH grown AS MATERIALIZED ${grown_ledger},
    corrected AS MATERIALIZED (WITH bank_transactions AS (FROM grown) FROM ${merge_ledger_corrections}),
    updated AS MATERIALIZED ${upsert_customers},
    booked AS MATERIALIZED ${book_new_loans}
FROM (
    -- The updated tables take the place of the inputs.
    WITH bank_transactions AS (SELECT * EXCLUDE (row_state) FROM corrected),
        bank_customers AS (SELECT * EXCLUDE (updated_at) FROM updated),
        bank_loans AS (SELECT * EXCLUDE (is_new) FROM booked)
    SELECT 'table' AS stage, table_name AS output_name, row_count, control_total FROM ${table_totals}
    UNION ALL SELECT 'report', 'fraud_flags', count(*), coalesce(sum(amount), 0) FROM ${fraud_flags}
    UNION ALL SELECT 'report', 'customer_segments', count(*), coalesce(sum(total_spend), 0) FROM ${customer_segments}
    UNION ALL
    SELECT 'report', 'loan_default_rates', count(*), coalesce(sum(total_loans), 0)::DECIMAL(38, 2)
    FROM ${loan_default_rates}
    UNION ALL SELECT 'report', 'credit_utilization', count(*), coalesce(sum(amount_owed), 0) FROM ${credit_utilization}
    UNION ALL SELECT 'report', 'monthly_cash_flow', count(*), coalesce(sum(net_cash_flow), 0) FROM ${monthly_cash_flow}
)
