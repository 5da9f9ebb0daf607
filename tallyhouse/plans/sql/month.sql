strftime(transaction_date, '%Y-%m')
