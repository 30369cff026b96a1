-- uses: customer_seasons, customer_status, book_seasons
-- Each customer's status in every season from their first purchase on, 'lapsed' included.
SELECT c.customer_id, c.first_season, s.season, coalesce(status, 'lapsed') AS status, bought.qty
FROM (SELECT DISTINCT customer_id, first_season FROM customer_seasons) c
JOIN book_seasons s ON s.season >= c.first_season
LEFT JOIN customer_seasons bought ON bought.customer_id = c.customer_id AND bought.season = s.season
LEFT JOIN customer_status judged ON judged.customer_id = c.customer_id AND judged.season = s.season
