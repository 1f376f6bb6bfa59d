-- Age and age band per customer row, as of 2024-05-19.
WITH cc_all AS (
    SELECT DISTINCT customer_id, full_name, customer_email,
           CASE WHEN length(CAST(customer_phone AS VARCHAR)) >= 10 THEN customer_phone END AS customer_phone,
           dob, system_status, connection_type, value_segment
    FROM customer_information
),
cc AS (SELECT * FROM cc_all WHERE customer_id IS NOT NULL)
SELECT customer_id, dob, CAST(2024 - year(dob) AS INT) AS age,
       CASE WHEN 2024 - year(dob) >= 16 AND 2024 - year(dob) < 26 THEN '16-25'
            WHEN 2024 - year(dob) BETWEEN 26 AND 40 THEN '26-40'
            WHEN 2024 - year(dob) BETWEEN 41 AND 60 THEN '41-60'
            ELSE '60+' END AS age_group
FROM cc
