-- uses: fact_at_levels, campaigns
SELECT level, sales_region, sales_area, season, campaign,
       count(*) FILTER (status <> 'churn' AND CASE campaign
           WHEN 'Farm_Visit' THEN farm_visit
           WHEN 'Guided_Planting' THEN guided_planting
           WHEN 'Free_Seed_Allocation' THEN free_seed_allocation
           WHEN 'Corn_Field_Day' THEN corn_field_day
           WHEN 'Corn_silage_sampling' THEN corn_silage_sampling
       END > 0) AS reached
FROM fact_at_levels, campaigns
WHERE level <> 'area'
GROUP BY level, sales_region, sales_area, season, campaign
