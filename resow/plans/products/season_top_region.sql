-- uses: product_top_region
SELECT season, top_region, count(*) AS products_won,
       CAST(sum(count(*)) OVER (PARTITION BY season) AS BIGINT) AS products_sold
FROM product_top_region
WHERE top_lines > 0
GROUP BY season, top_region
QUALIFY row_number() OVER (PARTITION BY season ORDER BY count(*) DESC, top_region) = 1
