WITH trials (rule, threshold) AS (
    VALUES ('outlier', 2), ('outlier', 3), ('outlier', 4), ('odd_hour', 3), ('odd_hour', 4), ('odd_hour', 5),
        ('rapid_fire', 5), ('rapid_fire', 15), ('rapid_fire', 30)
), reviewed AS (
    SELECT *, unnest(['outlier', 'odd_hour', 'rapid_fire']) AS rule
    FROM ${debit_history}
    JOIN (SELECT transaction_id, bool_or(is_fraud) AS is_fraud FROM fraud_reviews GROUP BY 1) USING (transaction_id)
), outcomes AS (
    SELECT rule, threshold, is_fraud,
        CASE rule
            WHEN 'outlier' THEN cents < 0 AND distance > threshold * threshold * spread
            WHEN 'odd_hour' THEN purchase_hour BETWEEN 1 AND threshold
            ELSE minutes_since_last <= threshold
        END IS TRUE AS is_flagged
    FROM trials LEFT JOIN reviewed USING (rule)
)
SELECT rule, threshold,
    count(*) FILTER (is_flagged AND is_fraud) AS true_positives,
    count(*) FILTER (is_flagged AND NOT is_fraud) AS false_positives,
    count(*) FILTER (NOT is_flagged AND is_fraud) AS false_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS rule_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS rule_recall
FROM outcomes
GROUP BY 1, 2
