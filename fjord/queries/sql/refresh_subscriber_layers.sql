-- Rows per published subscriber table after the layered refresh.
WITH parsed AS (
    SELECT billing_id, customer_id, billing_date, due_date, payment_date,
           TRY_CAST(trim(bill_amount) AS DOUBLE) AS amount
    FROM billing
),
customer_means AS (
    SELECT customer_id, avg(amount) AS mean_amount FROM parsed GROUP BY customer_id
),
cb AS (
    SELECT DISTINCT p.billing_id, p.customer_id, p.billing_date, p.due_date, p.payment_date,
           coalesce(p.amount, m.mean_amount) AS bill_amount
    FROM parsed p LEFT JOIN customer_means m ON p.customer_id IS NOT DISTINCT FROM m.customer_id
),
cc_all AS (
    SELECT DISTINCT customer_id, full_name, customer_email,
           CASE WHEN length(CAST(customer_phone AS VARCHAR)) >= 10 THEN customer_phone END AS customer_phone,
           dob, system_status, connection_type, value_segment
    FROM customer_information
),
cc AS (SELECT * FROM cc_all WHERE customer_id IS NOT NULL),
cr AS (SELECT * FROM (SELECT DISTINCT * FROM customer_rating) r WHERE customer_id IS NOT NULL),
d_distinct AS (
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
),
b AS (
    SELECT customer_id FROM cb WHERE customer_id IS NOT NULL GROUP BY customer_id
),
facts AS (
    SELECT count(*) AS n FROM b
    WHERE customer_id IN (SELECT customer_id FROM cc) AND customer_id IN (SELECT customer_id FROM cd)
),
segs AS (
    SELECT count(*) AS n FROM (
        SELECT value_segment FROM cc WHERE value_segment IS NOT NULL
          AND value_segment IN (SELECT c.value_segment FROM cc c JOIN cb x ON c.customer_id = x.customer_id)
          AND value_segment IN (SELECT c.value_segment FROM cc c JOIN cr r ON c.customer_id = r.customer_id
                                GROUP BY c.value_segment HAVING avg(r.rating) IS NOT NULL)
        GROUP BY value_segment) s
)
SELECT 'billing' AS table_name, 'raw' AS layer, (SELECT count(*) FROM billing) AS rows
UNION ALL SELECT 'customer_information', 'raw', (SELECT count(*) FROM customer_information)
UNION ALL SELECT 'customer_rating', 'raw', (SELECT count(*) FROM customer_rating)
UNION ALL SELECT 'device_information', 'raw', (SELECT count(*) FROM device_information)
UNION ALL SELECT 'clean_customer_information', 'clean', (SELECT count(*) FROM cc)
UNION ALL SELECT 'clean_billing', 'clean', (SELECT count(*) FROM cb)
UNION ALL SELECT 'clean_customer_rating', 'clean', (SELECT count(*) FROM cr)
UNION ALL SELECT 'clean_device_information', 'clean', (SELECT count(*) FROM cd)
UNION ALL SELECT 'customer_facts', 'fact', (SELECT n FROM facts)
UNION ALL SELECT 'value_segment_facts', 'fact', (SELECT n FROM segs)
