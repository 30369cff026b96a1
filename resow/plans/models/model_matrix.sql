-- uses: training_dataset, dataset_numbers, category_codes
WITH scaled AS (
    SELECT customer_id, season,
           list(coalesce((number - low) / nullif(high - low, 0), 0) ORDER BY feature) AS features
    FROM (
        SELECT *, min(number) OVER (PARTITION BY feature) AS low,
               max(number) OVER (PARTITION BY feature) AS high
        FROM dataset_numbers WHERE season <= 2019
    )
    GROUP BY ALL
)
SELECT customer_id, season, IF(season = 2019, 'holdout', 'train') AS split, is_active,
       (SELECT code FROM category_codes
        WHERE feature = 'main_region' AND category = t.main_region) AS main_region,
       (SELECT code FROM category_codes
        WHERE feature = 'main_area' AND category = t.main_area) AS main_area,
       (SELECT code FROM category_codes
        WHERE feature = 'size_tier' AND category = CAST(t.size_tier AS VARCHAR)) AS size_tier,
       (SELECT code FROM category_codes
        WHERE feature = 'fav_product' AND category = t.fav_product) AS fav_product,
       (SELECT code FROM category_codes
        WHERE feature = 'fav_retailer' AND category = t.fav_retailer) AS fav_retailer,
       (SELECT code FROM category_codes
        WHERE feature = 'fav_month' AND category = CAST(t.fav_month AS VARCHAR)) AS fav_month,
       (SELECT code FROM category_codes
        WHERE feature = 'ret_main_region' AND category = t.ret_main_region) AS ret_main_region,
       (SELECT code FROM category_codes
        WHERE feature = 'ret_main_area' AND category = t.ret_main_area) AS ret_main_area,
       flags, scaled.features
FROM training_dataset t JOIN scaled USING (customer_id, season)
