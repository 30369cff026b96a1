-- uses: corn_sales
-- The exact counts that approx_product_reach estimates.
SELECT product, coalesce(CAST(season AS VARCHAR), 'all') AS scope, count(*) AS lines,
       count(DISTINCT customer_id) AS customers, count(DISTINCT retailer_id) AS retailers,
       count(DISTINCT outlet_id) AS outlets
FROM corn_sales
WHERE product IS NOT NULL
GROUP BY product, ROLLUP (season)
