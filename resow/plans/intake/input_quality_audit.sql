-- uses: dated_orders, dated_contacts
WITH audited AS (
    SELECT 'order_lines' AS source_table, count(*) AS total_rows,
           count(*) FILTER (customer_id IS NULL) AS no_party,
           count(*) FILTER (order_date IS NULL) AS bad_date,
           count(*) FILTER (sales_region || sales_area || state_name IS NULL) AS no_territory,
           count(state_name) FILTER (state_name NOT IN (SELECT spelling FROM state_spellings))
               AS unknown_state,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated,
           count(*) FILTER (season IS NULL) AS no_season,
           count(*) FILTER (coalesce(qty, 0) <= 0) AS qty_not_positive,
           count(*) FILTER (year(order_date) + IF(month(order_date) >= 9, 1, 0) <> season)
               AS season_mismatch
    FROM dated_orders
    UNION ALL BY NAME
    SELECT 'crm_contacts' AS source_table, count(*) AS total_rows,
           count(*) FILTER (party_id IS NULL) AS no_party,
           count(*) FILTER (activity_date IS NULL) AS bad_date,
           count(*) FILTER (sales_region || sales_area || state_name IS NULL) AS no_territory,
           count(state_name) FILTER (state_name NOT IN (SELECT spelling FROM state_spellings))
               AS unknown_state,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_contacts)) AS repeated
    FROM dated_contacts
)
SELECT source_table, check_name, failed_rows, total_rows
FROM audited UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (source_table, total_rows))))
