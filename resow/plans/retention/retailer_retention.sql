-- uses: purchases, customer_seasons
WITH accounts AS (
    SELECT retailer_id, customer_id, season, sum(qty) AS qty FROM purchases
    WHERE retailer_id IS NOT NULL GROUP BY ALL
)
SELECT a.retailer_id, a.season + 1 AS season, count(*) AS customers, count(here.qty) AS kept,
       count(anywhere.qty) - count(here.qty) AS switched, count(*) - count(anywhere.qty) AS churned,
       count(here.qty) / count(*) AS retention,
       coalesce(sum(a.qty) FILTER (here.qty IS NULL), 0) AS lost_qty
FROM accounts a
LEFT JOIN accounts here
    ON here.retailer_id = a.retailer_id AND here.customer_id = a.customer_id
        AND here.season = a.season + 1
LEFT JOIN customer_seasons anywhere
    ON anywhere.customer_id = a.customer_id AND anywhere.season = a.season + 1
WHERE a.season < 2019
GROUP BY a.retailer_id, a.season
