-- uses: contact_tokens
SELECT CAST(month(activity_date) AS INTEGER) AS month_no, token, count(*) AS contacts
FROM (SELECT activity_date, unnest(tokens) AS token FROM contact_tokens)
WHERE activity_date BETWEEN DATE '2018-09-01' AND DATE '2019-08-31'
GROUP BY ALL
