-- uses: cohort_numbers, dataset_numbers, dataset_values
WITH features AS (
    -- A row of nulls names the features even if there are no customers.
    SELECT feature FROM (SELECT CAST(max(COLUMNS('^(product|ret|kpi)_')) AS VARCHAR)
                         FROM dataset_values WHERE false)
    UNPIVOT INCLUDE NULLS (nothing_yet FOR feature IN (COLUMNS(*)))
    WHERE feature NOT LIKE 'ret_main_%'
), pairs AS (
    SELECT feature, c.number AS cohort, f.number AS whole, abs(c.number - f.number) AS shift
    FROM cohort_numbers c JOIN dataset_numbers f USING (customer_id, feature)
    WHERE f.season = 2020
)
SELECT feature, count(shift) AS row_count,
       count(*) FILTER (shift > 1e-9 * greatest(1, abs(cohort), abs(whole))) AS differing_rows,
       avg(cohort) AS cohort_mean, avg(whole) AS full_mean, avg(shift) AS mean_abs_shift,
       max(shift) AS max_abs_shift
FROM features LEFT JOIN pairs USING (feature)
GROUP BY feature
