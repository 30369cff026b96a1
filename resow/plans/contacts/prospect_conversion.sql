-- uses: activity_flags, customer_seasons
SELECT season, token, count(*) AS prospects, count(*) FILTER (first_season = season) AS converted,
       count(*) FILTER (first_season > season) AS converted_later,
       coalesce(sum(qty) FILTER (first_season = season), 0) AS first_qty,
       count(*) FILTER (first_season = season) / count(*) AS conversion
FROM (SELECT DISTINCT customer_id, season, token FROM activity_flags
      WHERE season BETWEEN 2014 AND 2019)
LEFT JOIN (SELECT customer_id, first_season, qty FROM customer_seasons WHERE season = first_season)
    USING (customer_id)
WHERE coalesce(first_season, season) >= season
GROUP BY ALL
