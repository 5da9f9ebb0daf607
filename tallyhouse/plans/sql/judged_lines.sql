-- Every data line with its outcome in a load of all folders together.
WITH lines AS MATERIALIZED ${checked_lines}, customers AS (
    SELECT own_key FROM lines WHERE table_name = 'customers' AND fault IS NULL
), accounts AS (
    SELECT own_key FROM lines
    WHERE table_name = 'accounts' AND fault IS NULL AND (parent_key IS NULL OR parent_key IN (FROM customers))
), linked AS (
    SELECT * REPLACE (
        CASE
            WHEN fault IS NOT NULL OR parent_key IS NULL THEN fault
            WHEN parent_table = 'customers' AND parent_key NOT IN (FROM customers) THEN 'orphan'
            WHEN parent_table = 'accounts' AND parent_key NOT IN (FROM accounts) THEN 'orphan'
        END AS fault
    )
    FROM lines
)
SELECT *, coalesce(fault, if(row_number() OVER rivals = 1, 'loaded', 'duplicate_key')) AS outcome
FROM linked
WINDOW rivals AS (PARTITION BY table_name, own_key, fault ORDER BY file_name, line_no)
