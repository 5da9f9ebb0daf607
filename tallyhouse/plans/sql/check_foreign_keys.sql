WITH lines AS MATERIALIZED ${checked_lines}
SELECT file_name, line_no, if(parent_table = 'accounts', 'account_id', 'customer_id') AS column_name,
    parent_key AS missing_key
FROM lines AS child
WHERE parent_key IS NOT NULL
    AND NOT EXISTS (FROM lines WHERE table_name = child.parent_table AND own_key = child.parent_key)
