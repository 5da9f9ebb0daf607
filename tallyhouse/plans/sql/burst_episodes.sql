WITH debits AS ${placed_debits} FROM ${episodes_of_debits}
