-- uses: corn_sales
-- Every sold product in every season with sales.
SELECT *
FROM (SELECT DISTINCT product FROM corn_sales WHERE product IS NOT NULL),
     (SELECT DISTINCT season FROM corn_sales WHERE product IS NOT NULL)
