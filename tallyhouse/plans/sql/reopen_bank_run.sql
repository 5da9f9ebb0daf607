SELECT 'table' AS object_kind, table_name AS object_name, row_count, control_total FROM ${table_totals}
UNION ALL SELECT 'report', * FROM ${ledger_report_run}
UNION ALL SELECT 'report', * FROM ${fraud_detection_run}
UNION ALL SELECT 'report', * FROM ${segmentation_run}
UNION ALL SELECT 'report', * FROM ${business_report_run}
UNION ALL SELECT 'view', * FROM ${register_report_views}
