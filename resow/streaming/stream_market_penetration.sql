-- uses: corn_sales, farms_by_area
SELECT season, sales_area, count(DISTINCT customer_id) AS buyers, total_farms,
       count(DISTINCT customer_id) / nullif(total_farms, 0) AS penetration
FROM corn_sales LEFT JOIN farms_by_area USING (sales_area)
WHERE customer_id IS NOT NULL AND sales_area IS NOT NULL
GROUP BY season, sales_area, total_farms
