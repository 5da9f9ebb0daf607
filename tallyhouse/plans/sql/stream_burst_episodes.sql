WITH debits AS ${timely_feed_debits} FROM ${episodes_of_debits}
