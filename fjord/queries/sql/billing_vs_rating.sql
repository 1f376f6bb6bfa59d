-- Total billed and mean rating per customer with both.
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
cr AS (SELECT * FROM (SELECT DISTINCT * FROM customer_rating) r WHERE customer_id IS NOT NULL)
SELECT b.customer_id, b.total_bill_amount, r.average_rating
FROM (SELECT customer_id, sum(bill_amount) AS total_bill_amount FROM cb WHERE customer_id IS NOT NULL GROUP BY 1) b
JOIN (SELECT customer_id, avg(rating) AS average_rating FROM cr GROUP BY 1) r USING (customer_id)
