-- uses: dataset_rows, customer_lag_panel
SELECT *
FROM (SELECT customer_id, season, is_active FROM customer_lag_panel)
JOIN dataset_rows USING (customer_id, season)
