-- uses: seller_lags, trader_trends, trader_summaries, trader_streaks, main_territory, purchase_timing
-- All features of a retailer in a season, one column each.
SELECT * EXCLUDE (entity_type, entity_id, current_streak, arrival_count, lapse_count, modal_region,
                  modal_area)
         RENAME (max_partners AS max_customers, avg_partners AS avg_customers)
FROM (SELECT 'retailer' AS entity_type, retailer_id AS entity_id, * FROM seller_lags)
JOIN trader_trends USING (entity_type, entity_id, season)
JOIN trader_summaries USING (entity_type, entity_id, season)
JOIN trader_streaks USING (entity_type, entity_id, season)
LEFT JOIN main_territory USING (entity_type, entity_id, season)
LEFT JOIN purchase_timing USING (entity_type, entity_id, season)
