-- uses: product_grid, corn_sales
SELECT product, season, count(DISTINCT customer_id) AS customers,
       count(DISTINCT retailer_id) AS retailers, count(DISTINCT outlet_id) AS outlets
FROM product_grid LEFT JOIN corn_sales USING (product, season)
GROUP BY ALL
