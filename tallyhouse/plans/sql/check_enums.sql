SELECT file_name, line_no, column_name, if(raw_value IS NULL, 'missing', field.rule) AS rule, raw_value
FROM ${data_fields} AS field
WHERE (field.rule = 'not_listed' AND NOT is_valid) OR (column_name = 'account_type' AND raw_value IS NULL)
