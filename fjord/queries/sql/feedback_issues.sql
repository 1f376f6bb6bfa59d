-- Ratings whose feedback has a complaint word as a token.
WITH cr AS (SELECT * FROM (SELECT DISTINCT * FROM customer_rating) r WHERE customer_id IS NOT NULL)
SELECT customer_id, feedback FROM cr
WHERE list_has_any(string_split(feedback, ' '), ['issue', 'Not happy', 'facing', 'trouble'])
