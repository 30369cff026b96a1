-- uses: entity_sales
SELECT customer_id, season + 1 AS season, entity_type AS item_type,
       list(entity_id ORDER BY entity_id) AS item_names,
       list(lines ORDER BY entity_id) AS line_counts,
       list(qty ORDER BY entity_id) AS quantities
FROM (
    SELECT customer_id, season, entity_type, entity_id, count(*) AS lines, sum(qty) AS qty
    FROM entity_sales WHERE entity_type <> 'customer' AND customer_id IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
