-- uses: corn_sales
-- Each corn sale once for its customer, once for its retailer and once for its product.
SELECT 'customer' AS entity_type, customer_id AS entity_id, * FROM corn_sales
WHERE customer_id IS NOT NULL
UNION ALL SELECT 'retailer', retailer_id, * FROM corn_sales WHERE retailer_id IS NOT NULL
UNION ALL SELECT 'product', product, * FROM corn_sales WHERE product IS NOT NULL
