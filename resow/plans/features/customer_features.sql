-- uses: buyer_values, buyer_numbers, customer_lag_panel
SELECT customer_id, season, is_active, main_region, main_area, size_tier, fav_product, fav_retailer,
       fav_month, features
FROM (SELECT customer_id, season, is_active FROM customer_lag_panel)
JOIN buyer_values USING (customer_id, season)
JOIN (SELECT customer_id, season, list(number ORDER BY feature) AS features
      FROM buyer_numbers GROUP BY ALL)
    USING (customer_id, season)
