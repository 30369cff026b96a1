-- uses: territory_rollup, market_size_by_territory
WITH territories AS (
    SELECT IF(level = 'area', sales_area, sales_region) AS territory, * FROM territory_rollup
    WHERE level IN ('region', 'area')
), farms AS (
    SELECT 'area' AS level, sales_area AS territory, total_farms FROM market_size_by_territory
    UNION SELECT 'region', sales_region, region_farms FROM market_size_by_territory
)
SELECT t.level, t.territory, t.season, t.qty, t.clients, t.new, t.retained, t.regained, t.churn,
       t.not_client,
       total_farms, t.clients / nullif(total_farms, 0) AS penetration,
       t.new / nullif(t.clients, 0) AS pct_new,
       t.retained / nullif(t.clients, 0) AS pct_retained,
       t.regained / nullif(t.clients, 0) AS pct_regained,
       t.churn / nullif(p.clients, 0) AS pct_churn,
       (t.qty - p.qty) / nullif(p.qty, 0) AS qty_growth,
       (t.clients - p.clients) / nullif(p.clients, 0) AS clients_growth,
       (t.new - p.new) / nullif(p.new, 0) AS new_growth,
       (t.retained - p.retained) / nullif(p.retained, 0) AS retained_growth,
       (t.regained - p.regained) / nullif(p.regained, 0) AS regained_growth,
       (t.churn - p.churn) / nullif(p.churn, 0) AS churn_growth,
       (t.not_client - p.not_client) / nullif(p.not_client, 0) AS not_client_growth
FROM territories t
LEFT JOIN territories p
    ON p.level = t.level AND p.territory = t.territory AND p.season = t.season - 1
LEFT JOIN farms ON farms.level = t.level AND farms.territory = t.territory
WHERE t.season >= 2015
