-- Every unknown name is held against every known one of its kind.
WITH named AS (
    SELECT 'state' AS kind, state_name AS name FROM order_lines
    UNION ALL SELECT 'state', state_name FROM crm_contacts
    UNION ALL SELECT 'area', regexp_replace(area, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
    FROM market_size
), known AS (
    SELECT 'state' AS kind, spelling AS name, canonical_state AS meaning FROM state_spellings
    UNION SELECT 'area', sales_area, sales_area FROM order_lines WHERE sales_area IS NOT NULL
), strange AS (
    SELECT kind, name, count(*) AS row_count FROM named ANTI JOIN known USING (kind, name)
    WHERE name IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT s.kind, s.name, meaning,
           [lower(regexp_replace(one, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'))
            FOR one IN [s.name, k.name]] AS texts
    FROM strange s JOIN known k ON k.kind = s.kind
), measured AS (
    -- This function counts bytes, so each code point of a pair is first given a byte of its own.
    SELECT kind, name, meaning,
           levenshtein(translate(texts[1], letters, bytes), translate(texts[2], letters, bytes))
               AS distance
    FROM (SELECT *, array_to_string(list_distinct(string_split(texts[1] || texts[2], '')), '')
                        AS letters,
                 array_to_string([chr(CAST(n AS INTEGER)) FOR n IN range(1, 128)], '') AS bytes
          FROM pairs)
), nearest AS (
    SELECT kind, name, distance, list(DISTINCT meaning ORDER BY meaning) AS candidates
    FROM (FROM measured QUALIFY distance = min(distance) OVER (PARTITION BY kind, name))
    GROUP BY ALL
)
SELECT kind, name, row_count, CAST(distance AS INTEGER) AS distance,
       coalesce(candidates, []) AS candidates,
       IF(distance <= 2, IF(len(candidates) = 1, 'proposed', 'tie'), 'unknown') AS verdict
FROM strange LEFT JOIN nearest USING (kind, name)
