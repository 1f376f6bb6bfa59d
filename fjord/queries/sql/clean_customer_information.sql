-- Cleaned customers: short phones nulled, repeats and rows without id removed.
WITH cc_all AS (
    SELECT DISTINCT customer_id, full_name, customer_email,
           CASE WHEN length(CAST(customer_phone AS VARCHAR)) >= 10 THEN customer_phone END AS customer_phone,
           dob, system_status, connection_type, value_segment
    FROM customer_information
),
cc AS (SELECT * FROM cc_all WHERE customer_id IS NOT NULL)
SELECT * FROM cc
