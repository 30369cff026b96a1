-- uses: territory_sales, latest_territory
SELECT season, sales_area, sum(qty) AS total_qty,
       coalesce(sum(qty) FILTER (at_home), 0) AS reported_qty,
       coalesce(sum(qty) FILTER (at_home IS NULL), 0) AS omitted_qty,
       count(DISTINCT customer_id) FILTER (at_home IS NULL) AS omitted_customers
FROM territory_sales
LEFT JOIN (SELECT *, true AS at_home FROM latest_territory)
    USING (customer_id, sales_region, sales_area, state_name)
GROUP BY ALL
