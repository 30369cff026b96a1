-- uses: corn_sales, contact_tokens
SELECT customer_id, activity_date, min(order_date) AS next_order, count(*) AS lines, sum(qty) AS qty
FROM (SELECT DISTINCT customer_id, season, activity_date FROM contact_tokens)
JOIN corn_sales USING (customer_id, season)
WHERE order_date > activity_date
GROUP BY ALL
