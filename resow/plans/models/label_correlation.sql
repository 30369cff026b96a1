-- uses: training_numbers, training_dataset
SELECT feature,
       CASE WHEN min(number) < max(number) AND min(is_active) < max(is_active)
            THEN corr(number, is_active) END AS correlation
FROM training_numbers JOIN training_dataset USING (customer_id, season)
GROUP BY feature
