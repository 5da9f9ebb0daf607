WITH fields AS (
    SELECT table_name, record_id, column_no,
        coalesce(if(rule = 'timestamp', left(texts[column_no], 19), replace(texts[column_no], chr(10), ' ')), '')
            AS text
    FROM ${bank_values} JOIN ${bank_columns} USING (table_name)
)
SELECT table_name, record_id,
    string_agg(
        if(regexp_matches(text, '[,"\r\n]'), '"' || replace(text, '"', '""') || '"', text), ',' ORDER BY column_no
    ) AS record
FROM fields
GROUP BY 1, 2
