WITH fields AS (
    SELECT *, texts[column_no] AS text, count(*) OVER (PARTITION BY table_name, record_id, column_no) AS holders,
        row_number() OVER (PARTITION BY table_name, record_id, column_no) AS holder_no
    FROM ${bank_values} JOIN ${bank_columns} USING (table_name)
), judged AS (
    SELECT *, CASE
        WHEN text IS NULL THEN if(column_no = 1 OR column_name = 'account_type', 'missing', NULL)
        WHEN column_no = 1 THEN if(holders > 1 AND holder_no = 1, 'duplicate_key', NULL)
        WHEN rule = 'id' AND NOT EXISTS (
            FROM fields parent
            WHERE parent.column_no = 1 AND parent.column_name = fields.column_name AND parent.text = fields.text
        ) THEN 'orphan'
        WHEN rule = 'not_listed' AND NOT regexp_full_match(text, pattern) THEN 'not_listed'
        WHEN rule = 'length' AND NOT regexp_full_match(text, pattern) THEN 'too_long'
    END AS broken
    FROM fields
)
SELECT table_name, record_id, column_name, broken AS rule, text AS found_value FROM judged WHERE broken IS NOT NULL
