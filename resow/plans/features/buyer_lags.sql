-- uses: trader_lags
-- The lags of the customers who bought in the season before, one column each.
SELECT entity_id AS customer_id, season,
       coalesce(active[1], 0) AS active_lag1, coalesce(active[2], 0) AS active_lag2,
       coalesce(active[3], 0) AS active_lag3, coalesce(active[4], 0) AS active_lag4,
       coalesce(active[5], 0) AS active_lag5, coalesce(active[6], 0) AS active_lag6,
       lines[1] AS lines_lag1, lines[2] AS lines_lag2, lines[3] AS lines_lag3,
       lines[4] AS lines_lag4, lines[5] AS lines_lag5, lines[6] AS lines_lag6,
       qty[1] AS qty_lag1, qty[2] AS qty_lag2, qty[3] AS qty_lag3,
       qty[4] AS qty_lag4, qty[5] AS qty_lag5, qty[6] AS qty_lag6,
       products[1] AS products_lag1, products[2] AS products_lag2, products[3] AS products_lag3,
       products[4] AS products_lag4, products[5] AS products_lag5, products[6] AS products_lag6,
       partners[1] AS retailers_lag1, partners[2] AS retailers_lag2, partners[3] AS retailers_lag3,
       partners[4] AS retailers_lag4, partners[5] AS retailers_lag5, partners[6] AS retailers_lag6
FROM trader_lags
WHERE entity_type = 'customer' AND active[1] = 1
