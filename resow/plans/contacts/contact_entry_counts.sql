SELECT source_column, entry, count(*) AS occurrences, count(DISTINCT contact) AS contacts
FROM (
    SELECT contact, source_column, unnest(string_split(cell, ';')) AS entry
    FROM (SELECT row_number() OVER () AS contact, * FROM crm_contacts)
    UNPIVOT (cell FOR source_column IN (visit, phone, services, mail, field_events,
                sales_activities, other_notes))
)
GROUP BY ALL
