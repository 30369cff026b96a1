-- uses: corn_sales
WITH sold AS (
    SELECT * REPLACE (season + 1 AS season) FROM corn_sales WHERE customer_id IS NOT NULL
), by_product AS (
    SELECT customer_id, season, max(item) AS fav_product, max(qty) AS fav_product_qty,
           first(item ORDER BY qty DESC, item DESC) AS top_product
    FROM (SELECT customer_id, season, product AS item, sum(qty) AS qty FROM sold GROUP BY ALL)
    WHERE item IS NOT NULL GROUP BY ALL
), by_retailer AS (
    SELECT customer_id, season, max(item) AS fav_retailer, max(qty) AS fav_retailer_qty,
           first(item ORDER BY qty DESC, item DESC) AS top_retailer
    FROM (SELECT customer_id, season, retailer_id AS item, sum(qty) AS qty FROM sold GROUP BY ALL)
    WHERE item IS NOT NULL GROUP BY ALL
), by_month AS (
    SELECT customer_id, season, max(item) AS fav_month, max(qty) AS fav_month_qty,
           first(item ORDER BY qty DESC, item DESC) AS top_month
    FROM (SELECT customer_id, season, CAST(month(order_date) AS INTEGER) AS item, sum(qty) AS qty
          FROM sold GROUP BY ALL)
    WHERE item IS NOT NULL GROUP BY ALL
)
SELECT *
FROM (SELECT DISTINCT customer_id, season FROM sold)
LEFT JOIN by_product USING (customer_id, season)
LEFT JOIN by_retailer USING (customer_id, season)
LEFT JOIN by_month USING (customer_id, season)
