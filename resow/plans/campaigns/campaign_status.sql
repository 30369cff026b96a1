-- uses: placed_orders, latest_territory, territory_sales
WITH ordered AS (
    SELECT DISTINCT customer_id, season, min(season) OVER (PARTITION BY customer_id) AS first_season
    FROM placed_orders WHERE season BETWEEN 2013 AND 2019
)
SELECT customer_id, season, coalesce(sales_region, '0') AS sales_region,
       coalesce(sales_area, '0') AS sales_area,
       coalesce(state_name, '0') AS state_name,
       CASE WHEN first_season IS NULL THEN 'churn' WHEN ordered_before THEN 'retained'
            WHEN first_season = season THEN 'new' ELSE 'regained' END AS status,
       coalesce(qty, 0) AS qty
FROM (
    SELECT * FROM ordered
    FULL JOIN (SELECT customer_id, season + 1 AS season, true AS ordered_before FROM ordered)
        USING (customer_id, season)
)
JOIN latest_territory USING (customer_id)
LEFT JOIN territory_sales USING (customer_id, season, sales_region, sales_area, state_name)
WHERE season BETWEEN 2014 AND 2019
