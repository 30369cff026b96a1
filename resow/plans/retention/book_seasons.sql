-- The seasons of the books.
SELECT CAST(unnest(generate_series(2013, 2019)) AS INTEGER) AS season
