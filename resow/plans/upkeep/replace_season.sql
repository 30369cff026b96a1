-- uses: corn_sales
SELECT customer_id, season, count(*) AS lines, sum(qty) AS qty, IF(season = 2019, 2, 1) AS load_no
FROM corn_sales
WHERE customer_id IS NOT NULL AND (season = 2019 OR order_date <= DATE '2019-03-31')
GROUP BY customer_id, season
