-- The market sheet with its names unpadded and its repeated areas added up.
SELECT regexp_replace(area, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS sales_area,
       CAST(sum(coalesce(total_farms, 0)) AS BIGINT) AS total_farms
FROM market_size
GROUP BY ALL
