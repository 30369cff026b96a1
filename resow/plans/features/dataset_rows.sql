-- uses: dataset_values, dataset_numbers, activity_flags
-- The packed feature rows of the seasons 2014 to 2020, without the label.
SELECT customer_id, season, coalesce(main_region, '0') AS main_region,
       coalesce(main_area, '0') AS main_area,
       coalesce(size_tier, 0) AS size_tier, coalesce(fav_product, '0') AS fav_product,
       coalesce(fav_retailer, '0') AS fav_retailer, coalesce(fav_month, 0) AS fav_month,
       coalesce(ret_main_region, '0') AS ret_main_region,
       coalesce(ret_main_area, '0') AS ret_main_area,
       coalesce(flags, []) AS flags, features
FROM dataset_values
JOIN (SELECT customer_id, season, list(number ORDER BY feature) AS features
      FROM dataset_numbers GROUP BY ALL)
    USING (customer_id, season)
LEFT JOIN (SELECT customer_id, season, list(flag ORDER BY flag) AS flags
           FROM activity_flags GROUP BY ALL)
    USING (customer_id, season)
