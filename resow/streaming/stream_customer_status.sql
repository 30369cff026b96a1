-- uses: customer_status
SELECT customer_id, season, status, qty FROM customer_status
