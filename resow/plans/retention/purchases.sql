-- uses: corn_sales
-- Corn sales to a known customer in the seasons of the books.
SELECT * FROM corn_sales WHERE customer_id IS NOT NULL AND season BETWEEN 2013 AND 2019
