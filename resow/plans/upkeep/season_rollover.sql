-- uses: customer_lives
SELECT customer_id, first_season, max(season) FILTER (qty > 0) AS last_season,
       CAST(count(qty) AS INTEGER) AS active_seasons, sum(qty) AS total_qty,
       2019 - coalesce(max(season) FILTER (qty IS NULL), first_season - 1) AS streak,
       arg_max(status, season) AS status
FROM customer_lives
GROUP BY customer_id, first_season
