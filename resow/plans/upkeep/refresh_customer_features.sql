-- uses: customer_features, purchases, dated_orders
-- A full rebuild, beside the label and last season's quantity by the lines up to the end of March.
WITH interim AS (
    SELECT customer_id, season, sum(qty) AS qty
    FROM purchases WHERE order_date <= DATE '2019-03-31' GROUP BY ALL
), changed AS (
    SELECT DISTINCT customer_id, 1 AS touched FROM dated_orders
    WHERE qty > 0 AND season BETWEEN 2013 AND 2019 AND coalesce(order_date > DATE '2019-03-31', true)
)
SELECT f.*, coalesce(touched, 0) AS touched,
       CASE WHEN earlier.qty > 0 THEN IF(same.qty > 0, 1, 0) END AS old_is_active,
       earlier.qty AS old_qty_lag1
FROM customer_features f
LEFT JOIN changed ON changed.customer_id = f.customer_id
LEFT JOIN interim earlier ON earlier.customer_id = f.customer_id AND earlier.season = f.season - 1
LEFT JOIN interim same ON same.customer_id = f.customer_id AND same.season = f.season
