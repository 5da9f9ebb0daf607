-- Every data line with its values, and the first fault that can be seen on the line alone.
SELECT file_name, line_no, line.folder, line.table_name, list(raw_value ORDER BY column_no) AS texts,
    max(if(column_no = 1 AND is_valid, raw_value, NULL))::BIGINT AS own_key,
    max(if(column_no = 2 AND rule = 'id' AND is_valid, raw_value, NULL))::BIGINT AS parent_key,
    if(line.table_name = 'transactions', 'accounts', 'customers') AS parent_table,
    CASE
        WHEN NOT is_well_formed THEN 'malformed'
        WHEN bool_or(raw_value IS NULL AND (column_no = 1 OR column_name = 'account_type')) THEN 'missing_value'
        WHEN NOT bool_and(is_valid) THEN 'bad_value'
    END AS fault
FROM ${data_lines} AS line LEFT JOIN ${data_fields} USING (file_name, line_no)
GROUP BY file_name, line_no, line.folder, line.table_name, is_well_formed
