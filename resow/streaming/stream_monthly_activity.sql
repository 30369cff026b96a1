-- uses: contact_tokens
SELECT CAST(date_trunc('month', activity_date) AS DATE) AS month_start, token, season,
       count(*) AS contacts
FROM (SELECT activity_date, season, unnest(tokens) AS token FROM contact_tokens)
GROUP BY ALL
