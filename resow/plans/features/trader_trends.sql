-- uses: trader_lags
-- Differences, peak shares and ratios of the lags of each customer or retailer.
SELECT entity_type, entity_id, season,
       lines[1] AS lines_diff_lag1, lines[2] - lines[1] AS lines_diff_lag2,
       lines[3] - lines[2] AS lines_diff_lag3, lines[4] - lines[3] AS lines_diff_lag4,
       lines[5] - lines[4] AS lines_diff_lag5, lines[6] - lines[5] AS lines_diff_lag6,
       qty[1] AS qty_diff_lag1, qty[2] - qty[1] AS qty_diff_lag2,
       qty[3] - qty[2] AS qty_diff_lag3, qty[4] - qty[3] AS qty_diff_lag4,
       qty[5] - qty[4] AS qty_diff_lag5, qty[6] - qty[5] AS qty_diff_lag6,
       qty[1] / nullif(list_max(qty), 0) AS peak_share_lag1,
       qty[2] / nullif(list_max(qty), 0) AS peak_share_lag2,
       qty[3] / nullif(list_max(qty), 0) AS peak_share_lag3,
       qty[4] / nullif(list_max(qty), 0) AS peak_share_lag4,
       qty[5] / nullif(list_max(qty), 0) AS peak_share_lag5,
       qty[6] / nullif(list_max(qty), 0) AS peak_share_lag6,
       CASE WHEN qty[1] = 0 THEN 0 WHEN qty[2] > 0 THEN qty[1] / qty[2] ELSE 1 END AS qty_ratio,
       CASE WHEN lines[1] = 0 THEN 0 WHEN lines[2] > 0 THEN lines[1] / lines[2] ELSE 1 END
           AS lines_ratio
FROM trader_lags
WHERE entity_type = 'retailer' OR active[1] = 1
