SELECT table_name, if(own_key IS NULL, 'null_key', 'duplicate_key') AS rule, own_key AS key_value,
    count(*) AS line_count, count(DISTINCT file_name) AS file_count
FROM ${checked_lines}
WHERE fault IS DISTINCT FROM 'malformed' AND (own_key IS NOT NULL OR texts[1] IS NULL)
GROUP BY table_name, own_key
HAVING own_key IS NULL OR count(*) > 1
