-- uses: activity_counts
SELECT level, sales_region, sales_area, season, token,
       CAST(sum(contacts) AS BIGINT) AS contacts, count(DISTINCT customer_id) AS farms
FROM (
    SELECT 'region_area' AS level, * FROM activity_counts
    UNION ALL SELECT 'region', * REPLACE ('*' AS sales_area) FROM activity_counts
    UNION ALL SELECT 'area', * REPLACE ('*' AS sales_region) FROM activity_counts
)
GROUP BY ALL
