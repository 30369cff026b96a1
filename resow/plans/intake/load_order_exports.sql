-- uses: export_fields, quarantined_export_lines
SELECT line_id, run_season,
       cells[list_position(headings, 'Farmer')] AS customer_id,
       cells[list_position(headings, 'Soldto')] AS retailer_id,
       cells[list_position(headings, 'Shipto')] AS outlet_id,
       cells[list_position(headings, 'Material')] AS material,
       cells[list_position(headings, 'Product')] AS product,
       cells[list_position(headings, 'Product Group')] AS product_group,
       CAST(try_strptime(cells[list_position(headings, 'Order Date')], '%d.%m.%Y') AS DATE)
           AS order_date,
       TRY_CAST(cells[list_position(headings, 'Season year')] AS INTEGER) AS season,
       TRY_CAST(cells[list_position(headings, 'Order Qty (Chg + FOC)')] AS DOUBLE) AS qty,
       cells[list_position(headings, 'Region')] AS sales_region,
       cells[list_position(headings, 'Activity Sales Area')] AS sales_area,
       cells[list_position(headings, 'Activity State')] AS state_name,
       cells[list_position(headings, 'Activity Postal Code')] AS postal_code,
       cells[list_position(headings, 'Activity City')] AS city,
       cells[list_position(headings, 'Activity Political District')] AS district,
       cells[list_position(headings, 'Activity Promoter Area')] AS promoter_area
FROM export_fields ANTI JOIN quarantined_export_lines USING (line_id)
WHERE kind = 'transactions' AND octet_length(raw_line) > 0
