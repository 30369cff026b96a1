WITH bought AS (
    SELECT product_group, customer_id, season, sum(qty) AS qty,
           min(season) OVER (PARTITION BY product_group, customer_id) AS first_season
    FROM order_lines
    WHERE qty > 0 AND season BETWEEN 2013 AND 2019 AND customer_id IS NOT NULL
        AND product_group IS NOT NULL
    GROUP BY product_group, customer_id, season
), earlier AS (
    SELECT product_group, customer_id, season + 1 AS season, qty AS previous_qty FROM bought
)
SELECT product_group, season,
       CASE WHEN qty IS NULL THEN 'churn' WHEN previous_qty IS NOT NULL THEN 'retained'
            WHEN season = first_season THEN 'new' ELSE 'regained' END AS status,
       count(*) AS customers, sum(coalesce(qty, previous_qty)) AS volume
FROM bought FULL JOIN earlier USING (product_group, customer_id, season)
WHERE season BETWEEN 2014 AND 2019
GROUP BY ALL
