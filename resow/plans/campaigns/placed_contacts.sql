-- uses: contact_tokens
-- Customer contacts of 2014 to 2019, each in the territory where it was logged.
SELECT customer_id, season, coalesce(sales_region, '0') AS sales_region,
       coalesce(sales_area, '0') AS sales_area,
       coalesce(canonical_state, state_name, '0') AS state_name, tokens
FROM contact_tokens LEFT JOIN state_spellings ON spelling = state_name
WHERE season BETWEEN 2014 AND 2019
