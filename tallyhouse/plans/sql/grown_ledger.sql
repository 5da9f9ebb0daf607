FROM bank_transactions UNION ALL SELECT * EXCLUDE (posted_at) FROM ${stream_ledger_append}
