-- uses: seller_numbers
SELECT retailer_id, season, main_region, main_area, list(number ORDER BY feature) AS features
FROM seller_numbers
WHERE season <= 2019
GROUP BY ALL
