-- The contacts with their date parsed, and its season.
SELECT *, CAST(year(activity_date) + IF(month(activity_date) >= 9, 1, 0) AS INTEGER) AS season
FROM (
    SELECT * EXCLUDE (activity_date),
       CASE WHEN regexp_full_match(activity_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                 AND activity_date NOT LIKE '%.0000'
            THEN CAST(try_strptime(activity_date, '%d.%m.%Y') AS DATE) END AS activity_date
    FROM crm_contacts
)
