WITH exported AS MATERIALIZED (
    SELECT *, 'export/' || table_name || '.csv' AS file_name, 1 + row_number() OVER () AS line_no,
        record || chr(13) AS raw_line
    FROM ${export_bank_csv}
), landing_lines AS (
    SELECT file_name, line_no, raw_line FROM exported
), reloaded AS (
    WITH bank_customers AS ${load_customers_csv}, bank_accounts AS ${load_accounts_csv},
        bank_transactions AS ${load_transactions_csv}, bank_loans AS ${load_loans_csv}
    FROM ${bank_values}
)
SELECT table_name,
    if(line.outcome != 'loaded', line.outcome, if(source.texts = reloaded.texts, 'identical', 'changed')) AS outcome,
    count(*) AS row_count,
    coalesce(sum(source.texts[if(table_name = 'loans', 3, 4)]::DECIMAL(12, 2)), 0) AS control_total
FROM ${bank_values} AS source
JOIN exported USING (table_name, record_id)
JOIN (SELECT file_name, line_no, outcome FROM ${judged_lines}) AS line USING (file_name, line_no)
LEFT JOIN reloaded USING (table_name, record_id)
GROUP BY 1, 2
