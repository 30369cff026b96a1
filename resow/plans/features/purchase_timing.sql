-- uses: entity_sales
SELECT entity_type, entity_id, season + 1 AS season, avg(days_in) AS mean_days,
       CAST(max(days_in) AS INTEGER) AS max_days
FROM (SELECT *, order_date - make_date(season - 1, 9, 1) AS days_in FROM entity_sales)
WHERE entity_type <> 'product'
GROUP BY ALL
