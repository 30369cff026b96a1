-- uses: dated_contacts
-- The customers' dated contacts, with each channel's tokens and the distinct tokens of all.
SELECT *, list_distinct(flatten(by_channel)) AS tokens
FROM (
    SELECT party_id AS customer_id, activity_date, season, sales_region, sales_area, state_name,
           [[piece
             FOR piece IN string_split(
                 replace(replace(replace(replace(coalesce(cell, ''), ',', '; '), 'lll', 'll'),
                             'null', ''), ' ', '_'),
                 ';_')
             IF piece <> '' AND NOT contains(piece, 'none') AND NOT contains(piece, '?_Keine_?')]
            FOR cell IN [visit, phone, services, mail, field_events, sales_activities]]
                AS by_channel
    FROM dated_contacts
    WHERE starts_with(party_id, 'NE') AND activity_date IS NOT NULL
)
