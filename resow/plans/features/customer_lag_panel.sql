-- uses: buyer_lags, customer_seasons
SELECT customer_id, season, IF(bought.qty IS NULL, 0, 1) AS is_active,
       buyer_lags.* EXCLUDE (customer_id, season)
FROM buyer_lags LEFT JOIN customer_seasons bought USING (customer_id, season)
WHERE season <= 2019
