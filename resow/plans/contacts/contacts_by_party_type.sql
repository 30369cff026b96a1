-- uses: dated_contacts
SELECT IF(starts_with(party_id, 'NE'), 'customer', 'retailer') AS party_type,
       CAST(year(activity_date) AS INTEGER) AS calendar_year,
       CAST(month(activity_date) AS INTEGER) AS month_no,
       season, count(*) AS contacts, count(DISTINCT party_id) AS parties
FROM dated_contacts
WHERE party_id IS NOT NULL AND activity_date IS NOT NULL
GROUP BY ALL
