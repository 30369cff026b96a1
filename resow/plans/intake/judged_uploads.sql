-- Each upload with its outcome and run season.
WITH checked AS (
    SELECT *,
           CASE WHEN coalesce(file_name, '') = '' THEN 'no_file'
                WHEN lower(file_name) NOT LIKE '%.csv' THEN 'not_csv'
                WHEN NOT regexp_full_match(coalesce(input_year, ''), '[0-9]{4}') THEN 'no_season'
           END AS refusal
    FROM uploads
)
SELECT upload_id, kind, header_line,
       CASE WHEN refusal IS NOT NULL THEN refusal
            WHEN EXISTS (
                SELECT 1 FROM checked later
                WHERE later.refusal IS NULL AND later.kind = u.kind
                    AND later.input_year = u.input_year
                  AND (later.uploaded_at > u.uploaded_at
                       OR later.uploaded_at = u.uploaded_at AND later.upload_id > u.upload_id)
            ) THEN 'replaced'
            ELSE 'stored' END AS outcome,
       CASE WHEN refusal IS NULL THEN CAST(input_year AS INTEGER) END AS run_season
FROM checked u
