-- uses: customer_lives
SELECT first_season AS cohort, season, count(*) AS cohort_size, count(qty) AS active,
       count(*) FILTER (seasons_bought = season - first_season + 1) AS unbroken,
       coalesce(sum(qty), 0) AS qty, count(qty) / count(*) AS retention
FROM (SELECT *, count(qty) OVER (PARTITION BY customer_id ORDER BY season) AS seasons_bought
      FROM customer_lives)
GROUP BY first_season, season
