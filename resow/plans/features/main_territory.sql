-- uses: entity_sales
WITH counted AS (
    SELECT entity_type, entity_id, season + 1 AS season, sales_region, sales_area,
           count(sales_region) OVER (PARTITION BY entity_type, entity_id, season, sales_region)
               AS region_lines,
           count(sales_area) OVER (PARTITION BY entity_type, entity_id, season, sales_area)
               AS area_lines
    FROM entity_sales WHERE entity_type <> 'product'
)
SELECT entity_type, entity_id, season, max(sales_region) AS main_region,
       max(sales_area) AS main_area,
       first(sales_region ORDER BY region_lines DESC, sales_region) AS modal_region,
       first(sales_area ORDER BY area_lines DESC, sales_area) AS modal_area
FROM counted
GROUP BY ALL
