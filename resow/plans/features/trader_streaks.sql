-- uses: trader_lags
-- The six lags are read as a text of ones and zeros, newest first.
SELECT entity_type, entity_id, season,
       CAST(list_max([length(run) FOR run IN string_split(marks, '0')]) AS INTEGER)
           AS longest_streak,
       CAST(length(regexp_extract(marks, '^1*')) AS INTEGER) AS current_streak,
       CAST(length(regexp_extract(IF(entity_type = 'customer', marks[2:5], marks[3:5]), '^1*'))
            AS INTEGER) AS presence_streak,
       CAST(len(regexp_extract_all(marks[2:6], '10')) AS INTEGER) AS arrival_count,
       CAST(len(regexp_extract_all(marks, '01')) AS INTEGER) AS lapse_count
FROM (SELECT *, rpad(array_to_string(active, ''), 6, '0') AS marks FROM trader_lags)
WHERE entity_type = 'retailer' OR active[1] = 1
