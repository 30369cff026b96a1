-- uses: trader_trends
SELECT entity_id AS customer_id, * EXCLUDE (entity_type, entity_id)
FROM trader_trends
WHERE entity_type = 'customer' AND season <= 2019
