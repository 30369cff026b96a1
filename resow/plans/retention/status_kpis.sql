-- uses: customer_status
SELECT season, status, count(*) AS customers, sum(weight) AS volume, avg(weight) AS mean_volume,
       max(weight) AS max_volume, min(weight) AS min_volume
FROM (SELECT *, IF(status = 'churn', previous_qty, qty) AS weight FROM customer_status)
GROUP BY ALL
