-- uses: campaign_fact, campaigns
SELECT season, campaign, wanted AS status,
       count(*) FILTER (f.status = wanted AND CASE campaign
           WHEN 'Farm_Visit' THEN farm_visit
           WHEN 'Guided_Planting' THEN guided_planting
           WHEN 'Free_Seed_Allocation' THEN free_seed_allocation
           WHEN 'Corn_Field_Day' THEN corn_field_day
           WHEN 'Corn_silage_sampling' THEN corn_silage_sampling
       END > 0) AS reached
FROM campaign_fact f, campaigns,
     (SELECT unnest(['new', 'not_client', 'regained', 'retained']) AS wanted)
GROUP BY season, campaign, wanted
