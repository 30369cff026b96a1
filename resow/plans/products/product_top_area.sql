-- uses: product_grid, corn_sales
WITH leading_area AS (
    SELECT product, season, sales_area, count(*) AS lines
    FROM corn_sales WHERE sales_area IS NOT NULL
    GROUP BY product, sales_area, ROLLUP (season)
    QUALIFY row_number() OVER (PARTITION BY product, season ORDER BY count(*) DESC, sales_area) = 1
)
SELECT g.product, g.season, coalesce(seasonal.sales_area, '') AS top_area,
       coalesce(seasonal.lines, 0) AS top_lines, coalesce(overall.sales_area, '') AS overall_area
FROM product_grid g
LEFT JOIN leading_area seasonal ON seasonal.product = g.product AND seasonal.season = g.season
LEFT JOIN leading_area overall ON overall.product = g.product AND overall.season IS NULL
