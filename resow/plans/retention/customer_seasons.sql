-- uses: purchases
-- Each customer's quantity in the seasons in which they bought, and their first season.
SELECT customer_id, season, sum(qty) AS qty,
       min(season) OVER (PARTITION BY customer_id) AS first_season
FROM purchases
GROUP BY customer_id, season
