-- uses: buyer_values, seller_values, product_lifecycle, company_kpis
-- A customer's features beside those of their product, their retailer and the company.
SELECT b.*, p.* EXCLUDE (product, season), r.* EXCLUDE (ret_retailer_id, ret_season),
       k.* EXCLUDE (kpi_season)
FROM buyer_values b
LEFT JOIN (
    SELECT product, season, vs_others AS product_vs_others, age AS product_age,
           top_season AS product_top_season, vs_top AS product_vs_top,
           vs_top_phase AS product_vs_top_phase, phase AS product_phase
    FROM product_lifecycle
) p ON p.product = b.fav_product AND p.season = b.season - 1
LEFT JOIN (SELECT COLUMNS(*) AS 'ret_\0' FROM seller_values) r
    ON ret_retailer_id = b.fav_retailer AND ret_season = b.season
LEFT JOIN (SELECT COLUMNS(*) AS 'kpi_\0' FROM company_kpis) k ON kpi_season = b.season - 1
