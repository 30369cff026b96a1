-- uses: overall_status_series, quantity_by_status, territory_kpis, territory_rollup, monthly_activity, campaign_reach, campaign_reach_by_status
SELECT 'overall' AS report, '*' AS sales_region, '*' AS sales_area, series, season AS period,
       CAST(farms AS DOUBLE) AS value
FROM overall_status_series
UNION ALL
SELECT 'quantity', '*', '*', status, season, qty FROM quantity_by_status
UNION ALL
SELECT 'region', territory, '*', series, season, n
FROM territory_kpis
UNPIVOT INCLUDE NULLS (
    n FOR series IN (COLUMNS(* EXCLUDE (level, territory, season, qty, total_farms)))
)
WHERE level = 'region'
UNION ALL
SELECT 'area', sales_region, sales_area, series, season, n
FROM territory_rollup
UNPIVOT (n FOR series IN (clients, new, retained, regained, churn, not_client))
WHERE level = 'region_area'
UNION ALL
SELECT 'monthly', '*', '*', token, month_no, contacts
FROM monthly_activity JOIN campaigns ON token = campaign
UNION ALL
SELECT 'reach', sales_region, sales_area, campaign, season, reached FROM campaign_reach
UNION ALL
SELECT 'reach_status', '*', '*', campaign || ':' || status, season, reached
FROM campaign_reach_by_status
