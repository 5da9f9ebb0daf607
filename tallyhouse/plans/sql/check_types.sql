SELECT file_name, line_no, column_name, rule, raw_value FROM ${data_fields} WHERE NOT is_valid AND rule != 'not_listed'
UNION ALL
SELECT file_name, line_no, '*', 'malformed', NULL FROM ${data_lines} WHERE NOT is_well_formed
