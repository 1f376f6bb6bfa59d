-- Cleaned ratings: repeats and rows without id removed.
WITH cr AS (SELECT * FROM (SELECT DISTINCT * FROM customer_rating) r WHERE customer_id IS NOT NULL)
SELECT * FROM cr
