-- Cleaned devices: repeats and sparse rows removed, OS filled from vendor.
WITH d_distinct AS (
    SELECT DISTINCT customer_id, brand_name, model_name, os_name, os_vendor FROM device_information
),
d_dense AS (
    SELECT * FROM d_distinct
    WHERE CAST(customer_id IS NOT NULL AS INT) + CAST(brand_name IS NOT NULL AS INT)
        + CAST(model_name IS NOT NULL AS INT) + CAST(os_name IS NOT NULL AS INT)
        + CAST(os_vendor IS NOT NULL AS INT) >= 3
),
cd AS (
    SELECT customer_id, brand_name, model_name,
           coalesce(os_name, CASE os_vendor WHEN 'Norva Labs' THEN 'NorvaOS' WHEN 'Helix Group' THEN 'Helix' END)
               AS os_name,
           os_vendor
    FROM d_dense WHERE customer_id IS NOT NULL
)
SELECT * FROM cd
