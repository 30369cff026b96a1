-- uses: entity_sales
SELECT entity_type, entity_id,
       coalesce(sum(qty) FILTER (season = 2013), 0) AS qty_2013,
       coalesce(sum(qty) FILTER (season = 2014), 0) AS qty_2014,
       coalesce(sum(qty) FILTER (season = 2015), 0) AS qty_2015,
       coalesce(sum(qty) FILTER (season = 2016), 0) AS qty_2016,
       coalesce(sum(qty) FILTER (season = 2017), 0) AS qty_2017,
       coalesce(sum(qty) FILTER (season = 2018), 0) AS qty_2018,
       coalesce(sum(qty) FILTER (season = 2019), 0) AS qty_2019,
       count(*) FILTER (season = 2013) AS lines_2013,
       count(*) FILTER (season = 2014) AS lines_2014,
       count(*) FILTER (season = 2015) AS lines_2015,
       count(*) FILTER (season = 2016) AS lines_2016,
       count(*) FILTER (season = 2017) AS lines_2017,
       count(*) FILTER (season = 2018) AS lines_2018,
       count(*) FILTER (season = 2019) AS lines_2019
FROM entity_sales
WHERE season BETWEEN 2013 AND 2019
GROUP BY ALL
