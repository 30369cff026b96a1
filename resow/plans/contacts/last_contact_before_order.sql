-- uses: corn_sales, contact_tokens
SELECT o.customer_id, season, first_order, activity_date AS last_contact,
       CAST(first_order - activity_date AS INTEGER) AS days_before, tokens
FROM (
    SELECT customer_id, season, min(order_date) AS first_order FROM corn_sales
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
) o
ASOF LEFT JOIN (
    SELECT customer_id, activity_date, list_sort(list_distinct(flatten(list(tokens)))) AS tokens
    FROM contact_tokens GROUP BY ALL
) c ON c.customer_id = o.customer_id AND o.first_order >= c.activity_date
