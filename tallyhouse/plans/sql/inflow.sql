coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(22, 2)
