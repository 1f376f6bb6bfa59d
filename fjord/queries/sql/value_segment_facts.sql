-- Per value segment revenue, customers, ratings and billed customers.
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
cr AS (SELECT * FROM (SELECT DISTINCT * FROM customer_rating) r WHERE customer_id IS NOT NULL)
SELECT r.value_segment, r.total_revenue, n.num_customers, g.rating AS rating_by_value_segments,
       r.inactive_customers, g.rating AS csat_score
FROM (SELECT c.value_segment, sum(b.bill_amount) AS total_revenue, count(DISTINCT c.customer_id) AS inactive_customers
      FROM cc c JOIN cb b ON c.customer_id = b.customer_id GROUP BY c.value_segment) r
JOIN (SELECT value_segment, count(customer_id) AS num_customers FROM cc GROUP BY value_segment) n
  ON r.value_segment = n.value_segment
JOIN (SELECT c.value_segment, avg(x.rating) AS rating FROM cc c JOIN cr x ON c.customer_id = x.customer_id
      GROUP BY c.value_segment) g ON r.value_segment = g.value_segment
