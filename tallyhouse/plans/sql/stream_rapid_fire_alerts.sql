WITH bank_transactions AS ${timely_feed_debits} FROM ${rapid_fire_debits}
