-- uses: placed_contacts
SELECT *, count(*) AS contacts
FROM (SELECT * EXCLUDE (tokens), unnest(tokens) AS token FROM placed_contacts)
GROUP BY ALL
