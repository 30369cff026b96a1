-- uses: corn_sales, book_seasons
WITH sold AS (
    SELECT product, season, sum(qty) AS qty FROM corn_sales
    WHERE product IS NOT NULL AND season BETWEEN 2013 AND 2019 GROUP BY ALL
), cells AS (
    SELECT product, season, coalesce(qty, 0) AS qty
    FROM (SELECT * FROM (SELECT DISTINCT product FROM sold), book_seasons) LEFT JOIN sold
        USING (product, season)
), so_far AS (
    SELECT c.product, c.season, c.qty, min(s.season) AS launch, max(s.qty) AS top_qty,
           first(s.season ORDER BY s.qty DESC, s.season) AS top_season,
           avg(s.qty) FILTER (c.season - s.season IN (1, 2)) AS recent
    FROM cells c LEFT JOIN sold s ON s.product = c.product AND s.season <= c.season
    GROUP BY ALL
)
SELECT product, season, qty,
       100 * qty / nullif(sum(qty) OVER (PARTITION BY season), 0) AS vs_others,
       coalesce(season - launch + 1, 0) AS age, top_qty, top_season, qty / top_qty AS vs_top,
       CASE WHEN launch IS NOT NULL THEN IF(qty / top_qty > 0.65, 1, -1) END AS vs_top_phase,
       CASE WHEN launch IS NOT NULL
           THEN IF(qty > 0 AND (recent IS NULL OR qty >= recent), 1, -1) END AS phase
FROM so_far
