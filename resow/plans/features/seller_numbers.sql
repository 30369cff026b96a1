-- uses: seller_values
-- The plain numbers among a retailer's features, one row each.
SELECT retailer_id, season, main_region, main_area, feature, CAST(number AS DOUBLE) AS number
FROM seller_values
UNPIVOT INCLUDE NULLS (
    number FOR feature IN (COLUMNS(* EXCLUDE (retailer_id, season, main_region, main_area)))
)
