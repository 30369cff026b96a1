-- uses: buyer_values
-- The plain numbers among a customer's features, one row each.
SELECT customer_id, season, feature, CAST(number AS DOUBLE) AS number
FROM (SELECT * EXCLUDE (main_region, main_area, size_tier, fav_product, fav_retailer, fav_month)
      FROM buyer_values)
UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (customer_id, season))))
