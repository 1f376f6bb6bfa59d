-- Segments with the highest and lowest mean rating.
WITH cc_all AS (
    SELECT DISTINCT customer_id, full_name, customer_email,
           CASE WHEN length(CAST(customer_phone AS VARCHAR)) >= 10 THEN customer_phone END AS customer_phone,
           dob, system_status, connection_type, value_segment
    FROM customer_information
),
cc AS (SELECT * FROM cc_all WHERE customer_id IS NOT NULL),
cr AS (SELECT * FROM (SELECT DISTINCT * FROM customer_rating) r WHERE customer_id IS NOT NULL),
seg AS (
    SELECT c.value_segment, avg(r.rating) AS average_rating
    FROM cc c JOIN cr r ON c.customer_id = r.customer_id GROUP BY c.value_segment
    HAVING avg(r.rating) IS NOT NULL
)
(SELECT 'best' AS rank, value_segment, average_rating FROM seg
 ORDER BY average_rating DESC, value_segment ASC NULLS FIRST LIMIT 1)
UNION ALL
(SELECT 'worst' AS rank, value_segment, average_rating FROM seg
 ORDER BY average_rating ASC, value_segment ASC NULLS FIRST LIMIT 1)
