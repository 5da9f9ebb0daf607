SELECT DISTINCT table_name, row_count FROM ${create_bank_tables}
