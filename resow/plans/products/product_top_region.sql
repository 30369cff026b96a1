-- uses: product_grid, corn_sales
WITH leading_region AS (
    SELECT product, season, sales_region, count(*) AS lines
    FROM corn_sales WHERE sales_region IS NOT NULL
    GROUP BY product, sales_region, ROLLUP (season)
    QUALIFY row_number() OVER (PARTITION BY product, season ORDER BY lines DESC, sales_region) = 1
)
SELECT g.product, g.season, coalesce(seasonal.sales_region, '') AS top_region,
       coalesce(seasonal.lines, 0) AS top_lines,
       coalesce(overall.sales_region, '') AS overall_region
FROM product_grid g
LEFT JOIN leading_region seasonal ON seasonal.product = g.product AND seasonal.season = g.season
LEFT JOIN leading_region overall ON overall.product = g.product AND overall.season IS NULL
