-- uses: customer_seasons
-- The rows of the next season have quartiles of their own.
SELECT *, CASE WHEN previous_qty < q25 THEN 0 WHEN previous_qty > q75 THEN 3
               WHEN previous_qty NOT IN (q25, q75) THEN 1 END AS size_tier
FROM (
    SELECT customer_id, c.season + 1 AS season, qty AS previous_qty,
           quantile_cont(qty, 0.25) OVER pool AS q25, quantile_cont(qty, 0.75) OVER pool AS q75
    FROM customer_seasons c
    WINDOW pool AS (PARTITION BY c.season = 2019)
)
