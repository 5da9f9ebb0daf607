if(txn_count < 15, 'Low Frequency', if(txn_count < 40, 'Medium Frequency', 'High Frequency'))
