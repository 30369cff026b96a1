-- uses: dated_orders
SELECT retailer_id, CAST(date_trunc('month', order_date) AS DATE) AS month_start, count(*) AS lines,
       sum(greatest(qty, 0)) AS ordered_qty, sum(greatest(-qty, 0)) AS returned_qty
FROM dated_orders
WHERE product_group = 'Corn' AND retailer_id IS NOT NULL AND qty IS NOT NULL
    AND order_date IS NOT NULL
GROUP BY ALL
