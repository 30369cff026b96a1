-- uses: status_transitions, customer_lives
WITH RECURSIVE present AS (
    SELECT status, CAST(count(customer_id) AS DOUBLE) AS customers
    FROM (SELECT unnest(['new', 'retained', 'regained', 'churn', 'lapsed']) AS status)
    LEFT JOIN (SELECT * FROM customer_lives WHERE season = 2019) USING (status)
    GROUP BY status
), rates AS (
    SELECT a.status AS from_status, b.status AS to_status, b.customers AS today,
           coalesce(
               (SELECT sum(IF(t.to_status = b.status, t.customers, 0)) / sum(t.customers)
                FROM status_transitions t WHERE t.from_status = a.status),
               IF(b.status = 'lapsed', 1, 0)) AS rate
    FROM present a, present b
), projected AS (
    SELECT 2019 AS season, status, customers AS expected_customers FROM present
    UNION ALL
    SELECT season + 1, to_status, IF(to_status = 'new', today, sum(expected_customers * rate))
    FROM projected JOIN rates ON from_status = status
    WHERE season < 2029
    GROUP BY season, to_status, today
)
SELECT * FROM projected WHERE season > 2019
