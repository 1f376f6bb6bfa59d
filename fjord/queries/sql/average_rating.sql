-- Overall mean rating.
WITH cr AS (SELECT * FROM (SELECT DISTINCT * FROM customer_rating) r WHERE customer_id IS NOT NULL)
SELECT avg(rating) AS average_rating FROM cr
