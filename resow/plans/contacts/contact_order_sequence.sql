-- uses: corn_sales, contact_tokens
SELECT customer_id, season, product, qty, order_date, activity_date,
       CAST(activity_date >= order_date AS INTEGER) AS after_order
FROM corn_sales LEFT JOIN contact_tokens USING (customer_id, season)
WHERE customer_id IS NOT NULL
