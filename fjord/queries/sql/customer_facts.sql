-- Per-customer payment behaviour, plan, devices and bill frequency.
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
    SELECT customer_id,
           count(*) FILTER (WHERE payment_date > due_date) AS total_delayed_payments,
           count(*) FILTER (WHERE due_date > billing_date) AS total_ontime_payments,
           avg(bill_amount) AS avg_bill_value,
           max(billing_date) AS latest
    FROM cb WHERE customer_id IS NOT NULL GROUP BY customer_id
),
gaps AS (
    SELECT customer_id,
           coalesce(billing_date - lag(billing_date) OVER (PARTITION BY customer_id ORDER BY billing_date), 1) AS gap
    FROM cb WHERE customer_id IS NOT NULL
),
freq AS (SELECT customer_id, avg(gap) AS avg_frequency_rate FROM gaps GROUP BY customer_id),
plan AS (SELECT customer_id, min(value_segment) AS customer_plan FROM cc GROUP BY customer_id),
dev AS (
    SELECT customer_id, string_agg(pair, ',' ORDER BY pair COLLATE "C") AS devices
    FROM (SELECT customer_id, concat_ws(',', brand_name, model_name) AS pair FROM cd) x
    GROUP BY customer_id
)
SELECT b.customer_id, b.total_delayed_payments, b.total_ontime_payments, p.customer_plan, d.devices,
       b.avg_bill_value, f.avg_frequency_rate, b.avg_bill_value * f.avg_frequency_rate AS average_product,
       CAST(month(b.latest) AS INT) AS latest_month, CAST(year(b.latest) AS INT) AS latest_year
FROM b JOIN freq f USING (customer_id) JOIN plan p USING (customer_id) JOIN dev d USING (customer_id)
