SELECT transaction_id, account_id, transaction_date, amount,
    (cents < 0 AND distance > 9 * spread) IS TRUE AS is_outlier,
    (purchase_hour IN (1, 2, 3, 4)) IS TRUE AS is_odd_hour,
    (minutes_since_last <= 15) IS TRUE AS is_rapid_fire,
    is_outlier::INTEGER + is_odd_hour::INTEGER + is_rapid_fire::INTEGER AS rule_count
FROM ${debit_history}
WHERE rule_count > 0
