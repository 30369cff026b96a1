-- uses: load_order_exports
WITH bought AS (
    SELECT run_season, customer_id, season, sum(qty) AS qty,
           min(season) OVER (PARTITION BY run_season, customer_id) AS first_season
    FROM load_order_exports
    WHERE product_group = 'Corn' AND qty > 0 AND customer_id IS NOT NULL
      AND season BETWEEN 2013 AND run_season
    GROUP BY run_season, customer_id, season
), earlier AS (
    SELECT run_season, customer_id, season + 1 AS season, qty AS previous_qty FROM bought
)
SELECT run_season, season,
       CASE WHEN qty IS NULL THEN 'churn' WHEN previous_qty IS NOT NULL THEN 'retained'
            WHEN season = first_season THEN 'new' ELSE 'regained' END AS status,
       count(*) AS customers, sum(coalesce(qty, previous_qty)) AS volume
FROM bought FULL JOIN earlier USING (run_season, customer_id, season)
WHERE season BETWEEN 2014 AND run_season
GROUP BY ALL
