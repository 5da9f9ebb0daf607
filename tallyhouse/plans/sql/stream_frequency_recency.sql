WITH grown AS ${grown_ledger} FROM (WITH bank_transactions AS (FROM grown) FROM ${frequency_recency})
