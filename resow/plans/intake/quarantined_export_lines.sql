-- uses: export_fields
WITH picked AS (
    SELECT *,
           IF(kind = 'transactions',
              ['Farmer', 'Soldto', 'Shipto', 'Material', 'Product', 'Product Group', 'Order Date',
               'Season year', 'Order Qty (Chg + FOC)', 'Distribution channel', 'Auftragszuordnung'],
              ['SAP ID', 'Date', 'Visit', 'Phone', 'Services', 'Mail', 'Events', 'Sales Activities',
               'Others'])
           || ['Region', 'Activity Sales Area', 'Activity State', 'Activity Postal Code',
               'Activity City',
               'Activity Political District', 'Activity Promoter Area'] AS required,
           IF(kind = 'transactions', cells[list_position(headings, 'Season year')], NULL) AS season,
           IF(kind = 'transactions', cells[list_position(headings, 'Order Qty (Chg + FOC)')], NULL)
               AS qty,
           cells[list_position(headings, IF(kind = 'transactions', 'Order Date', 'Date'))] AS dated
    FROM export_fields
    WHERE octet_length(raw_line) > 0
), judged AS (
    SELECT line_id, upload_id, kind,
           CASE WHEN header_line IS NULL OR len(string_split(header_line, '"')) % 2 = 0
                     OR list_sort([h FOR h IN headings IF list_contains(required, h)])
                        <> list_sort(required)
                    THEN 'bad_header'
                WHEN line IS NULL THEN 'bad_encoding'
                WHEN line = header_line THEN 'repeated_header'
                WHEN len(string_split(line, '"')) % 2 = 0 OR len(cells) <> len(headings)
                    THEN 'field_count'
                WHEN NOT regexp_full_match(season, '[0-9]{4}')
                     OR NOT regexp_full_match(qty, '-?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
                WHEN dated IS NOT NULL
                     AND (NOT regexp_full_match(dated, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                          OR dated LIKE '%.0000' OR try_strptime(dated, '%d.%m.%Y') IS NULL)
                              THEN 'bad_date'
           END AS reason
    FROM picked
)
SELECT * FROM judged WHERE reason IS NOT NULL
