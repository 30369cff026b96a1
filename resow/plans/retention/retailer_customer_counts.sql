-- uses: corn_sales
-- The exact counts that approx_retailer_customers estimates.
WITH served AS (
    SELECT *, min(season) OVER (PARTITION BY retailer_id, customer_id) AS since FROM corn_sales
    WHERE retailer_id IS NOT NULL AND customer_id IS NOT NULL
)
SELECT retailer_id, season, count(*) AS lines, count(DISTINCT customer_id) AS customers,
       CAST(sum(count(DISTINCT customer_id) FILTER (since = season))
            OVER (PARTITION BY retailer_id ORDER BY season) AS BIGINT) AS customers_to_date
FROM served
GROUP BY retailer_id, season
