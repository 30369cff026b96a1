-- uses: judged_uploads
-- The lines of the stored exports, decoded and split, beside their split header.
WITH texts AS (
    SELECT *,
           CASE kind
               WHEN 'transactions' THEN try(decode(raw_line))
               ELSE array_to_string(
                   [chr(CAST('0x' || byte AS INTEGER))
                    FOR byte IN regexp_extract_all(hex(raw_line), '..')], '')
           END AS line
    FROM upload_lines JOIN judged_uploads USING (upload_id)
    WHERE outcome = 'stored' AND kind IN ('transactions', 'activities')
), split AS (
    SELECT *,
           [IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(header_line || ';', '((?:[^;"]|"[^"]*")*);', 1)]
                AS headings,
           [IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ';', '((?:[^;"]|"[^"]*")*);', 1)] AS cells
    FROM texts
)
SELECT line_id, upload_id, kind, run_season, header_line, raw_line, line,
       [replace(heading, '_', ' ') FOR heading IN headings] AS headings,
       [IF(cell IN ('', 'null'), NULL, cell) FOR cell IN cells] AS cells
FROM split
