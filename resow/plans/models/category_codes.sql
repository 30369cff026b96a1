-- uses: training_dataset
SELECT feature, category,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS INTEGER) AS code,
       count(*) AS row_count
FROM (SELECT CAST(COLUMNS(* EXCLUDE (customer_id, season, is_active, flags, features)) AS VARCHAR)
      FROM training_dataset)
UNPIVOT (category FOR feature IN (COLUMNS(*)))
GROUP BY feature, category
