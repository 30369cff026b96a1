-- uses: buyer_lags, trader_trends, trader_summaries, trader_streaks, customer_favourites, buyer_tiers, main_territory, purchase_timing
-- All features of a customer in a season, one column each.
SELECT * EXCLUDE (entity_type, entity_id, current_streak, lapse_count, top_product, top_retailer,
                  top_month, previous_qty, q25, q75, modal_region, modal_area)
         RENAME (max_partners AS max_retailers, avg_partners AS avg_retailers)
FROM (SELECT 'customer' AS entity_type, customer_id AS entity_id, * FROM buyer_lags)
JOIN trader_trends USING (entity_type, entity_id, season)
JOIN trader_summaries USING (entity_type, entity_id, season)
JOIN trader_streaks USING (entity_type, entity_id, season)
JOIN main_territory USING (entity_type, entity_id, season)
JOIN purchase_timing USING (entity_type, entity_id, season)
JOIN customer_favourites USING (customer_id, season)
JOIN buyer_tiers USING (customer_id, season)
