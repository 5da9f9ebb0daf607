-- One row per field of a well-formed line. is_valid is null for a null field.
SELECT file_name, line_no, folder, table_name, column_no, column_name, rule,
    nullif(nullif(if(piece LIKE '"%', replace(piece[2:-3], '""', '"'), piece[:-2]), ''), '\N') AS raw_value,
    CASE
        WHEN raw_value IS NULL THEN NULL
        WHEN NOT regexp_full_match(if(rule = 'not_listed', lower(raw_value), raw_value), pattern) THEN false
        WHEN rule = 'date' THEN try_cast(raw_value AS DATE)::VARCHAR IS NOT DISTINCT FROM raw_value
        WHEN rule = 'timestamp' THEN try_cast(raw_value AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM raw_value
        ELSE true
    END AS is_valid
FROM (
    SELECT *, pieces[column_no] AS piece FROM ${data_lines} JOIN ${bank_columns} USING (table_name) WHERE is_well_formed
)
