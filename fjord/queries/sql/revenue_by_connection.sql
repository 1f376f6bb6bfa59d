-- Billed revenue per connection type.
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
cc AS (SELECT * FROM cc_all WHERE customer_id IS NOT NULL)
SELECT c.connection_type, sum(b.bill_amount) AS total_bill_amount
FROM cc c JOIN cb b ON c.customer_id = b.customer_id GROUP BY c.connection_type
