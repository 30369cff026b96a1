-- uses: campaign_status, placed_contacts
SELECT customer_id, season, sales_region, sales_area, state_name,
       coalesce(s.status, 'not_client') AS status, coalesce(s.qty, 0) AS qty,
       IF(s.qty > 0, 1, 0) AS client,
       IF(s.status = 'new', 1, 0) AS is_new,
       IF(s.status = 'retained', 1, 0) AS is_retained,
       IF(s.status = 'regained', 1, 0) AS is_regained,
       IF(s.status = 'churn', 1, 0) AS is_churn,
       IF(s.status IS NULL, 1, 0) AS is_not_client,
       count(*) FILTER (list_contains(tokens, 'Farm_Visit')) AS farm_visit,
       count(*) FILTER (list_contains(tokens, 'Guided_Planting')) AS guided_planting,
       count(*) FILTER (list_contains(tokens, 'Free_Seed_Allocation')) AS free_seed_allocation,
       count(*) FILTER (list_contains(tokens, 'Corn_Field_Day')) AS corn_field_day,
       count(*) FILTER (list_contains(tokens, 'Corn_silage_sampling')) AS corn_silage_sampling
FROM campaign_status s
FULL JOIN placed_contacts USING (customer_id, season, sales_region, sales_area, state_name)
GROUP BY ALL
