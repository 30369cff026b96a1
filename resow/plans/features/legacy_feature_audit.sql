-- uses: customer_lag_panel, retailer_lag_panel
WITH counted AS (
    FROM order_lines WHERE product_group = 'Corn' AND qty > 0 AND season BETWEEN 2013 AND 2019
), items(entity_type, entity, measure, season, item, old_item) AS (
    SELECT 'customer', customer_id, 'products', season, product, product FROM counted
    UNION SELECT 'customer', customer_id, 'retailers', season, retailer_id, customer_id FROM counted
    UNION SELECT 'retailer', retailer_id, 'products', season, product, product FROM counted
    UNION SELECT 'retailer', retailer_id, 'customers', season, customer_id, customer_id FROM counted
), features AS (
    SELECT *, measure || '_lag' || k AS feature
    FROM (VALUES ('customer', 'products'), ('customer', 'retailers'), ('retailer', 'products'),
                 ('retailer', 'customers')) AS counts(entity_type, measure), range(1, 7) AS lags(k)
), panel(entity_type, entity, season, is_active, active) AS (
    SELECT 'customer', customer_id, season, is_active, concat(*COLUMNS('active_lag'))
    FROM customer_lag_panel
    UNION ALL SELECT 'retailer', retailer_id, season, NULL, concat(*COLUMNS('active_lag'))
    FROM retailer_lag_panel
), forms(entity_type, feature, is_active, now, old) AS (
    SELECT entity_type, feature, is_active, count(DISTINCT item) FILTER (i.season = p.season - k),
           count(DISTINCT old_item) FILTER (i.season = p.season - k)
           + IF(p.season - k >= 2013 AND count(old_item) FILTER (i.season <> p.season - k) > 0, 1, 0)
    FROM panel p JOIN features USING (entity_type) JOIN items i USING (entity_type, entity, measure)
    GROUP BY entity_type, feature, is_active, entity, p.season, k
    UNION ALL
    SELECT entity_type, 'longest_streak', is_active, length(list_max(string_split(active, '0'))),
           length(list_max(string_split(concat(is_active, left(active, 5)), '0')))
    FROM panel
)
SELECT entity_type, feature, count(now) AS row_count, count(*) FILTER (now <> old) AS differing_rows,
       avg(now) AS current_mean, avg(old) AS legacy_mean,
       nullif(corr(now, is_active), 'NaN') AS current_correlation,
       nullif(corr(old, is_active), 'NaN') AS legacy_correlation
FROM (SELECT entity_type, feature FROM features
      UNION SELECT entity_type, 'longest_streak' FROM features)
LEFT JOIN forms USING (entity_type, feature)
GROUP BY ALL
