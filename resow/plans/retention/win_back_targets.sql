-- uses: purchases, latest_territory, dated_contacts
WITH lost AS (
    SELECT customer_id, max(season) AS last_season, sum(qty) AS total_qty FROM purchases
    GROUP BY customer_id HAVING max(season) < 2019
)
SELECT customer_id, coalesce(t.sales_area, '0') AS sales_area,
       CAST(row_number() OVER (PARTITION BY coalesce(t.sales_area, '0')
                               ORDER BY total_qty DESC, customer_id) AS INTEGER) AS area_rank,
       last_season, total_qty,
       (SELECT max(activity_date) FROM dated_contacts WHERE party_id = customer_id) AS last_contact
FROM lost JOIN latest_territory t USING (customer_id)
