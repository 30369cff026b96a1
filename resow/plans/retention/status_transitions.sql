-- uses: customer_lives
SELECT later.season, earlier.status AS from_status, later.status AS to_status,
       count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY later.season, earlier.status) AS share
FROM customer_lives earlier
JOIN customer_lives later
    ON later.customer_id = earlier.customer_id AND later.season = earlier.season + 1
WHERE later.season >= 2015
GROUP BY later.season, earlier.status, later.status
