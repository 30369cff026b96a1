-- uses: placed_orders, farms_by_area
SELECT sales_area, sales_region, total_farms,
       CAST(sum(total_farms) OVER (PARTITION BY sales_region) AS BIGINT) AS region_farms
FROM (
    SELECT sales_area, first(sales_region ORDER BY order_date DESC NULLS LAST, sales_region DESC)
               AS sales_region
    FROM placed_orders
    WHERE season BETWEEN 2014 AND 2019 AND sales_region || sales_area || state_name IS NOT NULL
    GROUP BY sales_area
)
JOIN farms_by_area USING (sales_area)
