SELECT season, max(season) OVER () - season AS seasons_back, count(*) AS lines
FROM order_lines WHERE season IS NOT NULL GROUP BY season
