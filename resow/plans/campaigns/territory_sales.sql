-- uses: placed_orders
SELECT customer_id, season, sales_region, sales_area, state_name, sum(qty) AS qty
FROM placed_orders
WHERE season BETWEEN 2014 AND 2019 AND sales_region || sales_area || state_name IS NOT NULL
GROUP BY ALL
