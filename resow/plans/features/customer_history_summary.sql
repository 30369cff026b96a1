-- uses: trader_summaries
SELECT entity_id AS customer_id, * EXCLUDE (entity_type, entity_id)
       RENAME (max_partners AS max_retailers, avg_partners AS avg_retailers)
FROM trader_summaries
WHERE entity_type = 'customer' AND season <= 2019
