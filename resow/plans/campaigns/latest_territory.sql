-- uses: placed_orders
SELECT customer_id, order_date, sales_region, sales_area, state_name
FROM placed_orders
WHERE season BETWEEN 2013 AND 2019
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY order_date DESC NULLS LAST, sales_region DESC NULLS LAST, sales_area DESC NULLS LAST,
             state_name DESC NULLS LAST) = 1
