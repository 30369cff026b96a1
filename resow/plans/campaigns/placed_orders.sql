-- uses: dated_orders
-- Known customers' corn lines, cancelled ones too, with state spellings unified.
SELECT customer_id, season, order_date, qty, sales_region, sales_area,
       coalesce(canonical_state, state_name) AS state_name
FROM dated_orders LEFT JOIN state_spellings ON spelling = state_name
WHERE product_group = 'Corn' AND qty >= 0 AND customer_id IS NOT NULL
