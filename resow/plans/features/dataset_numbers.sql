-- uses: dataset_values
-- The plain numbers of the training and scoring rows, one row each, with 0 for null.
SELECT customer_id, season, feature, coalesce(CAST(number AS DOUBLE), 0) AS number
FROM (
    SELECT * EXCLUDE (main_region, main_area, size_tier, fav_product, fav_retailer, fav_month,
                      ret_main_region, ret_main_area)
    FROM dataset_values
)
UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (customer_id, season))))
