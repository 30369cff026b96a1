-- uses: export_fields, quarantined_export_lines
SELECT line_id, run_season,
       cells[list_position(headings, 'SAP ID')] AS party_id,
       CAST(try_strptime(cells[list_position(headings, 'Date')], '%d.%m.%Y') AS DATE)
           AS activity_date,
       cells[list_position(headings, 'Visit')] AS visit,
       cells[list_position(headings, 'Phone')] AS phone,
       cells[list_position(headings, 'Services')] AS services,
       cells[list_position(headings, 'Mail')] AS mail,
       cells[list_position(headings, 'Events')] AS field_events,
       cells[list_position(headings, 'Sales Activities')] AS sales_activities,
       cells[list_position(headings, 'Others')] AS other_notes,
       cells[list_position(headings, 'Region')] AS sales_region,
       cells[list_position(headings, 'Activity Sales Area')] AS sales_area,
       cells[list_position(headings, 'Activity State')] AS state_name,
       cells[list_position(headings, 'Activity Postal Code')] AS postal_code,
       cells[list_position(headings, 'Activity City')] AS city,
       cells[list_position(headings, 'Activity Political District')] AS district,
       cells[list_position(headings, 'Activity Promoter Area')] AS promoter_area
FROM export_fields ANTI JOIN quarantined_export_lines USING (line_id)
WHERE kind = 'activities' AND octet_length(raw_line) > 0
