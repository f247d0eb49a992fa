-- The cells of the using statement's `files` under their header names. Records whose field count
-- differs from the header's are left out.
WITH tokens AS (
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS token_no
    FROM (
        SELECT file_id,
            regexp_extract_all(
                regexp_replace(raw_text, '^\x{FEFF}', '') || chr(10), '(?:"[^"]*"|[^",\n])*[,\n]'
            ) AS found
        FROM files
    )
),
placed AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS field,
        count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line_no
    FROM tokens
),
fields AS (
    SELECT file_id, line_no, row_number() OVER (same_line ORDER BY token_no) AS field_no,
        count(*) OVER same_line AS width,
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') AS cell
    FROM placed
    WINDOW same_line AS (PARTITION BY file_id, line_no)
    QUALIFY width > 1 OR field <> ''
),
records AS (
    SELECT *, (dense_rank() OVER (PARTITION BY file_id ORDER BY line_no) - 1)::INT AS record_no
    FROM fields
),
headers AS (
    SELECT file_id, width, cell AS header, min(field_no) AS field_no
    FROM records WHERE record_no = 0 AND cell IS NOT NULL GROUP BY ALL
)
SELECT file_id, record_no, map(list(header), list(cell)) AS cells
FROM records JOIN headers USING (file_id, width, field_no)
WHERE record_no > 0
GROUP BY ALL
