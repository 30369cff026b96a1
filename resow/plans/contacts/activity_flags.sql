-- uses: contact_tokens
SELECT DISTINCT customer_id, season, channel, token, channel || '_' || token AS flag
FROM (
    SELECT customer_id, season, channel, unnest(listed) AS token
    FROM (
        SELECT customer_id, season, unnest(by_channel) AS listed,
               unnest(['visit', 'phone', 'services', 'mail', 'field_events', 'sales_activities'])
                   AS channel
        FROM contact_tokens
    )
)
