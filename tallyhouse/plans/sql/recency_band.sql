if(days_since_last_txn <= 30, 'Active', if(days_since_last_txn <= 90, 'Cooling Off', 'Dormant'))
