-- uses: campaign_fact
-- Each fact row once for each level of the territory rollup.
SELECT 'region_area' AS level, * FROM campaign_fact
UNION ALL SELECT 'region', * REPLACE ('*' AS sales_area) FROM campaign_fact
UNION ALL SELECT 'area', * REPLACE ('*' AS sales_region) FROM campaign_fact
