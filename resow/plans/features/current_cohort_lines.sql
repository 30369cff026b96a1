SELECT * EXCLUDE (distribution_channel, order_assignment)
FROM order_lines
WHERE customer_id IN (SELECT customer_id FROM order_lines WHERE season = 2019)
