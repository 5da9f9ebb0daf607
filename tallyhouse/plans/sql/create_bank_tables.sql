SELECT table_name, column_name, column_no, data_type, count(record_id) AS row_count,
    count(record_id) - count(texts[column_no]) AS null_count
FROM ${bank_columns} LEFT JOIN ${bank_values} USING (table_name)
GROUP BY ALL
