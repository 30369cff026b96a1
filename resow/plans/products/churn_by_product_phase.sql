-- uses: customer_favourites, customer_status, product_lifecycle
SELECT f.season, age, phase, vs_top_phase, count(*) AS customers,
       count(*) FILTER (status = 'churn') AS churned,
       count(*) FILTER (status = 'churn') / count(*) AS churn_rate
FROM customer_favourites f
JOIN customer_status USING (customer_id, season)
JOIN product_lifecycle p ON p.product = f.top_product AND p.season = f.season - 1
GROUP BY ALL
