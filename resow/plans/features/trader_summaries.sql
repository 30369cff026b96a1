-- uses: trader_lags
-- Totals, means and maxima over the lags of each customer or retailer.
WITH other_lines AS (
    SELECT * FROM order_lines
    WHERE qty > 0 AND product_group IS DISTINCT FROM 'Corn' AND season >= 2013
)
SELECT entity_type, entity_id, season,
       CAST(list_sum(active) AS INTEGER) AS active_seasons,
       CAST(6 - list_sum(active) AS INTEGER) AS inactive_seasons,
       CAST(list_sum(lines) AS BIGINT) AS total_lines, list_avg(lines) AS avg_lines,
       list_sum(qty) AS total_qty, list_avg(qty) AS avg_qty, list_max(qty) AS max_qty,
       list_max(qty) - list_avg(qty) AS max_minus_avg,
       list_max(products) AS max_products, list_avg(products) AS avg_products,
       list_max(partners) AS max_partners, list_avg(partners) AS avg_partners,
       IF(entity_type = 'customer',
          (SELECT IF(max(o.season) = t.season - 1, sum(o.qty), NULL) FROM other_lines o
           WHERE o.customer_id = entity_id AND o.season BETWEEN t.season - 6 AND t.season - 1),
          (SELECT count(*) FROM other_lines o
           WHERE o.retailer_id = entity_id AND o.season BETWEEN t.season - 6 AND t.season - 1)
       ) AS other_volume
FROM trader_lags t
WHERE entity_type = 'retailer' OR active[1] = 1
