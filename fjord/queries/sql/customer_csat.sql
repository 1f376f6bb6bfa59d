-- Mean rating per customer.
WITH cr AS (SELECT * FROM (SELECT DISTINCT * FROM customer_rating) r WHERE customer_id IS NOT NULL)
SELECT customer_id, avg(rating) AS csat_score FROM cr GROUP BY customer_id
