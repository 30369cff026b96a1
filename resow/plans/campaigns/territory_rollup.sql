-- uses: fact_at_levels
SELECT level, sales_region, sales_area, season, sum(qty) AS qty,
       count(*) FILTER (client = 1) AS clients,
       count(*) FILTER (status = 'new') AS new,
       count(*) FILTER (status = 'retained') AS retained,
       count(*) FILTER (status = 'regained') AS regained,
       count(*) FILTER (status = 'churn') AS churn,
       count(*) FILTER (status = 'not_client') AS not_client,
       CAST(sum(farm_visit) AS BIGINT) AS farm_visit,
       CAST(sum(guided_planting) AS BIGINT) AS guided_planting,
       CAST(sum(free_seed_allocation) AS BIGINT) AS free_seed_allocation,
       CAST(sum(corn_field_day) AS BIGINT) AS corn_field_day,
       CAST(sum(corn_silage_sampling) AS BIGINT) AS corn_silage_sampling
FROM fact_at_levels
GROUP BY ALL
