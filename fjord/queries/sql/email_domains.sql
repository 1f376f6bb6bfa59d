-- Customer rows per e-mail domain.
WITH cc_all AS (
    SELECT DISTINCT customer_id, full_name, customer_email,
           CASE WHEN length(CAST(customer_phone AS VARCHAR)) >= 10 THEN customer_phone END AS customer_phone,
           dob, system_status, connection_type, value_segment
    FROM customer_information
),
cc AS (SELECT * FROM cc_all WHERE customer_id IS NOT NULL)
SELECT CASE WHEN strpos(customer_email, '@') > 0 THEN split_part(customer_email, '@', 2) END AS email_domain,
       count(*) AS count
FROM cc GROUP BY 1
