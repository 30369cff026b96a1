-- uses: territory_rollup
SELECT season, series, CAST(sum(n) AS BIGINT) AS farms
FROM territory_rollup
UNPIVOT (n FOR series IN (clients, new, retained, regained, churn, not_client))
WHERE level = 'region' AND season >= 2015
GROUP BY ALL
