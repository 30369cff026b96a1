-- uses: training_dataset, dataset_numbers
-- Every numeric value of the training table, one row each.
SELECT * FROM dataset_numbers WHERE season <= 2019
UNION ALL
SELECT customer_id, season, unnest(['season', 'is_active', 'size_tier', 'fav_month']),
       unnest([season, is_active, size_tier, fav_month])
FROM training_dataset
