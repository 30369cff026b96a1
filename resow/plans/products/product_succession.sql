-- uses: purchases
WITH RECURSIVE bought AS (
    SELECT DISTINCT customer_id, season, product, min(season) OVER (PARTITION BY product) AS launch
    FROM purchases WHERE product IS NOT NULL
), successors AS (
    SELECT a.product, b.product AS successor, count(DISTINCT a.customer_id) AS movers
    FROM bought a
    JOIN bought b ON b.customer_id = a.customer_id AND b.season = a.season + 1
        AND b.launch > a.launch
    ANTI JOIN bought kept
        ON kept.customer_id = a.customer_id AND kept.season = b.season AND kept.product = a.product
    GROUP BY a.product, b.product
    QUALIFY row_number() OVER (PARTITION BY a.product ORDER BY movers DESC, b.product) = 1
), walked AS (
    SELECT DISTINCT product, launch, product AS reached, 0 AS hops FROM bought
    UNION ALL
    SELECT walked.product, launch, successor, hops + 1
    FROM walked JOIN successors s ON s.product = reached
)
SELECT product, launch, successor, coalesce(movers, 0) AS movers,
       arg_max(reached, hops) AS final_product, max(hops) AS hops
FROM walked LEFT JOIN successors USING (product)
GROUP BY ALL
