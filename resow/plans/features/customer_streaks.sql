-- uses: trader_streaks
SELECT entity_id AS customer_id, * EXCLUDE (entity_type, entity_id)
FROM trader_streaks
WHERE entity_type = 'customer' AND season <= 2019
