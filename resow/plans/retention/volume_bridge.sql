-- uses: customer_status, book_seasons
SELECT season,
       coalesce(sum(c.previous_qty), 0) AS previous_qty,
       coalesce(sum(c.qty) FILTER (status = 'new'), 0) AS new_qty,
       coalesce(sum(c.qty) FILTER (status = 'regained'), 0) AS regained_qty,
       coalesce(sum(change) FILTER (status = 'retained' AND change > 0), 0) AS expansion,
       coalesce(sum(-change) FILTER (status = 'retained' AND change < 0), 0) AS contraction,
       coalesce(sum(c.previous_qty) FILTER (status = 'churn'), 0) AS churn_qty,
       coalesce(sum(c.qty), 0) AS qty
FROM book_seasons LEFT JOIN (SELECT *, qty - previous_qty AS change FROM customer_status) c
    USING (season)
WHERE season >= 2014
GROUP BY season
