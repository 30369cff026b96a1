-- uses: customer_seasons
SELECT customer_id, season,
       CASE WHEN qty IS NULL THEN 'churn' WHEN previous_qty IS NOT NULL THEN 'retained'
            WHEN first_season < season THEN 'regained' ELSE 'new' END AS status,
       coalesce(qty, 0) AS qty, coalesce(previous_qty, 0) AS previous_qty
FROM customer_seasons
FULL JOIN (SELECT customer_id, season + 1 AS season, qty AS previous_qty FROM customer_seasons)
    USING (customer_id, season)
WHERE season BETWEEN 2014 AND 2019
