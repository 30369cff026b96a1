-- uses: entity_sales, book_seasons
-- Per customer or retailer and season, each measure as a list whose element K is lag K.
WITH sold AS (
    SELECT entity_type, entity_id, season, count(*) AS lines, sum(qty) AS qty,
           count(DISTINCT product) AS products,
           count(DISTINCT IF(entity_type = 'customer', retailer_id, customer_id)) AS partners
    FROM entity_sales
    WHERE entity_type <> 'product' AND season BETWEEN 2013 AND 2019
    GROUP BY ALL
), grid AS (
    SELECT * FROM (SELECT DISTINCT entity_type, entity_id FROM sold), book_seasons
)
SELECT entity_type, entity_id, grid.season + 1 AS season,
       list(IF(sold.lines > 0, 1, 0)) OVER back AS active,
       list(coalesce(sold.lines, 0)) OVER back AS lines,
       list(coalesce(sold.qty, 0)) OVER back AS qty,
       list(coalesce(sold.products, 0)) OVER back AS products,
       list(coalesce(sold.partners, 0)) OVER back AS partners
FROM grid LEFT JOIN sold USING (entity_type, entity_id, season)
WINDOW back AS (PARTITION BY entity_type, entity_id ORDER BY grid.season DESC
                ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING)
