-- uses: training_dataset
WITH folded AS (
    SELECT * EXCLUDE (flags, features), IF(season = 2019, 'holdout', 'train') AS split,
           CAST(coalesce(list_sum([unicode(customer_id[n + 1]) FOR n IN range(length(customer_id))]),
                         0) % 5 AS INTEGER) AS fold
    FROM training_dataset
), cells AS (
    SELECT * FROM (
        SELECT customer_id, season, is_active, split, fold,
               CAST(COLUMNS('main_|size_|fav_') AS VARCHAR)
        FROM folded
    ) UNPIVOT (category FOR feature IN (COLUMNS('main_|size_|fav_')))
), tallies AS (
    SELECT feature, category, fold, count(*) AS n, sum(is_active) AS stayed
    FROM cells WHERE split = 'train' GROUP BY ALL
), priors AS (
    SELECT asker.split, asker.fold, avg(source.is_active) AS prior
    FROM (SELECT DISTINCT split, fold FROM folded) asker
    LEFT JOIN folded source
        ON source.split = 'train' AND (asker.split = 'holdout' OR source.fold <> asker.fold)
    GROUP BY ALL
), rates AS (
    SELECT customer_id, season, is_active, c.split, c.fold, prior, c.feature,
           (coalesce(sum(stayed) FILTER (c.split = 'holdout' OR t.fold <> c.fold), 0) + 20 * prior)
           / (coalesce(sum(n) FILTER (c.split = 'holdout' OR t.fold <> c.fold), 0) + 20) AS rate
    FROM cells c
    JOIN priors p ON p.split = c.split AND p.fold = c.fold
    LEFT JOIN tallies t ON t.feature = c.feature AND t.category = c.category
    GROUP BY customer_id, season, is_active, c.split, c.fold, prior, c.feature
)
SELECT customer_id, season, is_active, split, fold, prior,
       max(rate) FILTER (feature = 'main_region') AS main_region_rate,
       max(rate) FILTER (feature = 'main_area') AS main_area_rate,
       max(rate) FILTER (feature = 'ret_main_region') AS ret_main_region_rate,
       max(rate) FILTER (feature = 'ret_main_area') AS ret_main_area_rate,
       max(rate) FILTER (feature = 'size_tier') AS size_tier_rate,
       max(rate) FILTER (feature = 'fav_product') AS fav_product_rate,
       max(rate) FILTER (feature = 'fav_month') AS fav_month_rate,
       max(rate) FILTER (feature = 'fav_retailer') AS fav_retailer_rate
FROM rates
GROUP BY customer_id, season, is_active, split, fold, prior
