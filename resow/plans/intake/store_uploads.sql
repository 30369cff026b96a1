-- uses: judged_uploads
SELECT upload_id, kind, outcome, run_season,
       count(line_id) FILTER (outcome = 'stored') AS stored_lines
FROM judged_uploads LEFT JOIN upload_lines USING (upload_id)
GROUP BY ALL
