-- A line is well-formed if its fields, each with its comma, put it together again and are as many as declared.
SELECT *,
    array_to_string(pieces, '') = line || ','
        AND len(pieces) = (SELECT count(*) FROM ${bank_columns} WHERE table_name = split.table_name)
        AS is_well_formed
FROM (
    SELECT file_name, line_no, regexp_extract(file_name, '(?s)^(.*)/', 1) AS folder,
        regexp_extract(file_name, '/(customers|accounts|transactions|loans)\.csv$', 1) AS table_name,
        regexp_replace(raw_line, '\r$', '') AS line,
        regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),') AS pieces
    FROM landing_lines
    WHERE line_no != 1 AND line != '' AND table_name != ''
) AS split
