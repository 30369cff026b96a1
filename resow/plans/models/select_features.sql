-- uses: label_correlation, training_dataset
WITH ranked AS (
    SELECT feature,
           (row_number() OVER (ORDER BY round(correlation, 9) DESC, feature))::INTEGER AS corr_rank
    FROM label_correlation WHERE correlation IS NOT NULL
    QUALIFY corr_rank <= 50
), reasons AS (
    SELECT unnest(['customer_id', 'season']) AS feature, 'key' AS reason, 1 AS precedence
    UNION ALL SELECT unnest(['main_region', 'main_area', 'ret_main_region', 'ret_main_area',
                             'size_tier', 'fav_product', 'fav_month', 'fav_retailer']),
                     'category', 2
    UNION ALL SELECT feature, 'correlated', 3 FROM ranked
    UNION ALL SELECT unnest(flags), 'activity', 4 FROM training_dataset
)
SELECT feature, arg_min(reason, precedence) AS reason, corr_rank
FROM reasons LEFT JOIN ranked USING (feature)
GROUP BY ALL
