-- uses: dated_orders
-- Corn lines of positive quantity, booked to any season.
SELECT * FROM dated_orders WHERE product_group = 'Corn' AND qty > 0 AND season IS NOT NULL
