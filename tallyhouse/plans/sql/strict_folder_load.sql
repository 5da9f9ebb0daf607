WITH lines AS MATERIALIZED ${checked_lines}, verdicts AS (
    SELECT file_name, count(*) AS data_lines, min(line_no) FILTER (is_bad) AS first_bad
    FROM (
        SELECT file_name, line_no,
            fault IS NOT NULL
            OR line_no > min(line_no) OVER (PARTITION BY file_name, own_key)
            OR (parent_key IS NOT NULL AND NOT EXISTS (
                FROM lines
                WHERE folder = child.folder AND table_name = child.parent_table AND own_key = child.parent_key
            )) AS is_bad
        FROM lines AS child
    )
    GROUP BY 1
), files AS (
    SELECT DISTINCT file_name, regexp_extract(file_name, '(?s)^(.*)/', 1) AS folder,
        list_position(
            ['/customers.csv', '/accounts.csv', '/transactions.csv', '/loans.csv'], regexp_extract(file_name, '/[^/]*$')
        ) AS turn
    FROM landing_lines
)
SELECT file_name, status, if(status = 'failed', first_bad, NULL) AS first_bad_line,
    if(status = 'loaded', coalesce(data_lines, 0), 0) AS loaded_rows
FROM (
    SELECT *, CASE
        WHEN turn > min(turn) FILTER (first_bad IS NOT NULL) OVER (PARTITION BY folder) THEN 'skipped'
        WHEN first_bad IS NOT NULL THEN 'failed'
        ELSE 'loaded'
    END AS status
    FROM files LEFT JOIN verdicts USING (file_name)
    WHERE turn IS NOT NULL
)
