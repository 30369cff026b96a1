-- uses: customer_status, activity_flags, book_seasons, campaigns
WITH buyers AS (
    SELECT season, campaign, status = 'retained' AS stayed,
           EXISTS (SELECT 1 FROM activity_flags f
                   WHERE f.customer_id = c.customer_id AND f.season = c.season
                       AND token = campaign) AS met
    FROM customer_status c, campaigns
    WHERE previous_qty > 0
)
SELECT *, (reached_stayed / nullif(reached, 0))
          / nullif(unreached_stayed / nullif(unreached, 0), 0) AS lift
FROM (
    SELECT season, campaign, count(*) FILTER (met) AS reached,
           count(*) FILTER (met AND stayed) AS reached_stayed,
           count(*) FILTER (NOT met) AS unreached,
           count(*) FILTER (NOT met AND stayed) AS unreached_stayed
    FROM (SELECT * FROM book_seasons, campaigns WHERE season >= 2014) LEFT JOIN buyers
        USING (season, campaign)
    GROUP BY ALL
)
