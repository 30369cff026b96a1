-- uses: judged_uploads, quarantined_export_lines
SELECT upload_id, kind, run_season,
       count(*) FILTER (octet_length(raw_line) > 0 AND reason IS NULL) AS loaded,
       count(reason) AS quarantined, count(*) FILTER (octet_length(raw_line) = 0) AS empty_lines
FROM judged_uploads
LEFT JOIN upload_lines USING (upload_id)
LEFT JOIN (SELECT line_id, reason FROM quarantined_export_lines) USING (line_id)
WHERE outcome = 'stored' AND kind IN ('transactions', 'activities')
GROUP BY ALL
